-- Rows per partition value of the three correct marts.
WITH g AS (
  SELECT f.facility_type, CAST(v.visit_timestamp AS DATE) AS visit_date
  FROM visits v JOIN facilities f ON v.facility_id = f.id WHERE f.facility_type IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT f.facility_type,
         regexp_replace(coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, ''),
                        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS full_name
  FROM visits v JOIN facilities f ON v.facility_id = f.id JOIN patients p ON v.patient_id = p.id
  WHERE f.facility_type IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT f.facility_name, CAST(v.visit_timestamp AS DATE) AS visit_date
  FROM visits v JOIN facilities f ON v.facility_id = f.id WHERE f.facility_name IS NOT NULL GROUP BY 1, 2)
SELECT 'facility_type_avg_time_spent_per_visit_date' AS mart, strftime(visit_date, '%Y-%m') AS partition_value,
       COUNT(*) AS rows FROM g GROUP BY 2
UNION ALL
SELECT 'patient_sum_treatment_cost_per_facility_type', replace(facility_type, ' ', '_'), COUNT(*) FROM c GROUP BY 2
UNION ALL
SELECT 'facility_name_min_time_spent_per_visit_date', strftime(visit_date, '%Y-%m'), COUNT(*) FROM m GROUP BY 2
