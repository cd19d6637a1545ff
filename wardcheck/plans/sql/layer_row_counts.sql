-- Staging against normalised row counts; visits cut at 2026-12-31.
WITH c AS (
  SELECT 'facilities' AS table_name, (SELECT COUNT(*) FROM src_generated_facilities) AS source_rows,
         (SELECT COUNT(*) FROM facilities) AS target_rows
  UNION ALL
  SELECT 'patients', (SELECT COUNT(*) FROM src_generated_patients), (SELECT COUNT(*) FROM patients)
  UNION ALL
  SELECT 'visits', (SELECT COUNT(*) FROM src_generated_visits
                    WHERE visit_timestamp < TIMESTAMP '2027-01-01 00:00:00'),
         (SELECT COUNT(*) FROM visits))
SELECT table_name, source_rows, target_rows,
       CASE WHEN source_rows = target_rows THEN 'passed' ELSE 'failed' END AS status
FROM c
