-- The five smallest missing staged visit keys, nulls last.
WITH nat AS (
  SELECT p.external_id AS patient_id, f.external_id AS facility_id, v.visit_timestamp
  FROM visits v LEFT JOIN facilities f ON v.facility_id = f.id LEFT JOIN patients p ON v.patient_id = p.id),
src AS (
  SELECT DISTINCT patient_id, facility_id, visit_timestamp FROM src_generated_visits
  WHERE visit_timestamp < TIMESTAMP '2027-01-01 00:00:00'),
missing AS (
  SELECT * FROM src s
  WHERE NOT EXISTS (SELECT 1 FROM nat t WHERE t.patient_id IS NOT DISTINCT FROM s.patient_id
                    AND t.facility_id IS NOT DISTINCT FROM s.facility_id
                    AND t.visit_timestamp IS NOT DISTINCT FROM s.visit_timestamp))
SELECT CAST(row_number() OVER (ORDER BY patient_id NULLS LAST, facility_id NULLS LAST,
                               visit_timestamp NULLS LAST) AS INTEGER) AS rank,
       patient_id, facility_id, visit_timestamp
FROM missing
ORDER BY rank
LIMIT 5
