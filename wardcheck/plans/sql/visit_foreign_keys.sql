-- Visits whose non-null reference has no parent row, per layer and column.
WITH o AS (
  SELECT 'src' AS layer, 'facility_id' AS column_name, COUNT(*) AS orphans FROM src_generated_visits v
  WHERE v.facility_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM src_generated_facilities f WHERE f.facility_id = v.facility_id)
  UNION ALL
  SELECT 'src', 'patient_id', COUNT(*) FROM src_generated_visits v
  WHERE v.patient_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM src_generated_patients p WHERE p.patient_id = v.patient_id)
  UNION ALL
  SELECT 'nf3', 'facility_id', COUNT(*) FROM visits v
  WHERE v.facility_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM facilities f WHERE f.id = v.facility_id)
  UNION ALL
  SELECT 'nf3', 'patient_id', COUNT(*) FROM visits v
  WHERE v.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = v.patient_id))
SELECT layer, column_name, orphans, CASE WHEN orphans = 0 THEN 'passed' ELSE 'failed' END AS status FROM o
