-- Per distinct expectation: roster rows with and without the expected flag.
WITH e AS (SELECT DISTINCT id, expected_is_active FROM roster_expectations),
c AS (
  SELECT e.id, e.expected_is_active,
         COUNT(r.id) FILTER (WHERE r.is_active IS NOT DISTINCT FROM e.expected_is_active) AS matching_rows,
         COUNT(r.id) FILTER (WHERE r.is_active IS DISTINCT FROM e.expected_is_active) AS mismatching_rows
  FROM e LEFT JOIN roster r ON r.id = e.id GROUP BY 1, 2)
SELECT id, expected_is_active, matching_rows, mismatching_rows,
       CASE WHEN matching_rows = 0 AND mismatching_rows = 0 THEN 'missing'
            WHEN matching_rows > 0 AND mismatching_rows = 0 THEN 'passed' ELSE 'failed' END AS status
FROM c
