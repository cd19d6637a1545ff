-- Non-empty tables, row counts, key alignment and unique visit keys; cutoff 2026-12-31.
WITH nat AS (
  SELECT p.external_id AS patient_id, f.external_id AS facility_id, v.visit_timestamp
  FROM visits v LEFT JOIN facilities f ON v.facility_id = f.id LEFT JOIN patients p ON v.patient_id = p.id),
src AS (
  SELECT DISTINCT patient_id, facility_id, visit_timestamp FROM src_generated_visits
  WHERE visit_timestamp < TIMESTAMP '2027-01-01 00:00:00'),
c AS (
  SELECT 'not_empty' AS check_name, 'src_generated_facilities' AS table_name,
         CASE WHEN (SELECT COUNT(*) FROM src_generated_facilities) = 0 THEN 1 ELSE 0 END AS violations
  UNION ALL SELECT 'not_empty', 'src_generated_patients', CASE WHEN (SELECT COUNT(*) FROM src_generated_patients) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'not_empty', 'src_generated_visits', CASE WHEN (SELECT COUNT(*) FROM src_generated_visits) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'not_empty', 'facilities', CASE WHEN (SELECT COUNT(*) FROM facilities) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'not_empty', 'patients', CASE WHEN (SELECT COUNT(*) FROM patients) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'not_empty', 'visits', CASE WHEN (SELECT COUNT(*) FROM visits) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'row_count', 'facilities', abs((SELECT COUNT(*) FROM src_generated_facilities) - (SELECT COUNT(*) FROM facilities))
  UNION ALL SELECT 'row_count', 'patients', abs((SELECT COUNT(*) FROM src_generated_patients) - (SELECT COUNT(*) FROM patients))
  UNION ALL SELECT 'row_count', 'visits', abs((SELECT COUNT(*) FROM src_generated_visits
                                                WHERE visit_timestamp < TIMESTAMP '2027-01-01 00:00:00') - (SELECT COUNT(*) FROM visits))
  UNION ALL SELECT 'key_alignment', 'facilities', (SELECT COUNT(*) FROM (SELECT DISTINCT facility_id FROM src_generated_facilities) s
     WHERE NOT EXISTS (SELECT 1 FROM facilities t WHERE t.external_id IS NOT DISTINCT FROM s.facility_id))
  UNION ALL SELECT 'key_alignment', 'patients', (SELECT COUNT(*) FROM (SELECT DISTINCT patient_id FROM src_generated_patients) s
     WHERE NOT EXISTS (SELECT 1 FROM patients t WHERE t.external_id IS NOT DISTINCT FROM s.patient_id))
  UNION ALL SELECT 'key_alignment', 'visits', (SELECT COUNT(*) FROM src s
     WHERE NOT EXISTS (SELECT 1 FROM nat t WHERE t.patient_id IS NOT DISTINCT FROM s.patient_id
                       AND t.facility_id IS NOT DISTINCT FROM s.facility_id
                       AND t.visit_timestamp IS NOT DISTINCT FROM s.visit_timestamp))
  UNION ALL SELECT 'unique_key', 'visits', (SELECT COUNT(*) FROM visits)
     - (SELECT COUNT(*) FROM (SELECT DISTINCT patient_id, facility_id, visit_timestamp FROM visits)))
SELECT check_name, table_name, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations = 0 THEN 'passed' ELSE 'failed' END AS status
FROM c
