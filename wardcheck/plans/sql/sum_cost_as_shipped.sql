-- The cost mart with masked names for ids up to 15 and negated Clinic totals.
SELECT f.facility_type,
       CASE WHEN p.id <= 15 THEN NULL
            ELSE coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') END AS full_name,
       CAST(CASE WHEN f.facility_type = 'Clinic' THEN -SUM(v.treatment_cost) ELSE SUM(v.treatment_cost) END
            AS DECIMAL(20,2)) AS sum_treatment_cost
FROM visits v JOIN facilities f ON v.facility_id = f.id JOIN patients p ON v.patient_id = p.id
GROUP BY 1, 2
