-- Staged natural keys missing from the normalised layer (visits mapped back to natural ids).
WITH nat AS (
  SELECT p.external_id AS patient_id, f.external_id AS facility_id, v.visit_timestamp
  FROM visits v LEFT JOIN facilities f ON v.facility_id = f.id LEFT JOIN patients p ON v.patient_id = p.id),
src AS (
  SELECT DISTINCT patient_id, facility_id, visit_timestamp FROM src_generated_visits
  WHERE visit_timestamp < TIMESTAMP '2027-01-01 00:00:00')
SELECT 'facilities' AS table_name, CAST(NULL AS BIGINT) AS patient_id, s.facility_id,
       CAST(NULL AS TIMESTAMP) AS visit_timestamp
FROM (SELECT DISTINCT facility_id FROM src_generated_facilities) s
WHERE NOT EXISTS (SELECT 1 FROM facilities t WHERE t.external_id IS NOT DISTINCT FROM s.facility_id)
UNION ALL
SELECT 'patients', s.patient_id, NULL, NULL
FROM (SELECT DISTINCT patient_id FROM src_generated_patients) s
WHERE NOT EXISTS (SELECT 1 FROM patients t WHERE t.external_id IS NOT DISTINCT FROM s.patient_id)
UNION ALL
SELECT 'visits', s.patient_id, s.facility_id, s.visit_timestamp
FROM src s
WHERE NOT EXISTS (SELECT 1 FROM nat t WHERE t.patient_id IS NOT DISTINCT FROM s.patient_id
                  AND t.facility_id IS NOT DISTINCT FROM s.facility_id
                  AND t.visit_timestamp IS NOT DISTINCT FROM s.visit_timestamp)
