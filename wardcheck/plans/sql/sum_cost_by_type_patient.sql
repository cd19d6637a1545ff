-- Total cost per facility type and stripped full name.
SELECT f.facility_type,
       regexp_replace(coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, ''),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS full_name,
       SUM(v.treatment_cost) AS sum_treatment_cost
FROM visits v JOIN facilities f ON v.facility_id = f.id JOIN patients p ON v.patient_id = p.id
WHERE f.facility_type IS NOT NULL
GROUP BY 1, 2
