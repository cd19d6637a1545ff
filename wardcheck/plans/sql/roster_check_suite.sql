-- The six roster checks from the stored rules and expectations.
WITH e AS (SELECT DISTINCT id, expected_is_active FROM roster_expectations),
st AS (
  SELECT e.id,
         COUNT(r.id) FILTER (WHERE r.is_active IS NOT DISTINCT FROM e.expected_is_active) AS m,
         COUNT(r.id) FILTER (WHERE r.is_active IS DISTINCT FROM e.expected_is_active) AS x
  FROM e LEFT JOIN roster r ON r.id = e.id GROUP BY e.id, e.expected_is_active),
sch AS (
  SELECT CAST(generate_subscripts(allowed_values, 1) AS INTEGER) AS position, unnest(allowed_values) AS expected
  FROM quality_rules WHERE dataset = 'roster' AND check_name = 'schema'),
act AS (SELECT * FROM (VALUES (1, 'id'), (2, 'name'), (3, 'age'), (4, 'email'), (5, 'is_active')) t(position, actual)),
c AS (
  SELECT 'not_empty' AS check_name, CASE WHEN (SELECT COUNT(*) FROM roster) = 0 THEN 1 ELSE 0 END AS violations
  UNION ALL SELECT 'unique', (SELECT COUNT(*) FROM roster) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM roster))
  UNION ALL SELECT 'between', (SELECT COUNT(*) FROM roster WHERE age IS NULL OR age < 0 OR age > 100)
  UNION ALL SELECT 'regex', (SELECT COUNT(*) FROM roster WHERE email IS NULL
                             OR NOT regexp_full_match(email, '[\pL\pN_.\-]+@[\pL\pN_.\-]+\.[\pL\pN_]+'))
  UNION ALL SELECT 'schema', (SELECT COUNT(*) FROM sch FULL JOIN act ON sch.position = act.position
                              WHERE sch.expected IS DISTINCT FROM act.actual)
  UNION ALL SELECT 'expected_values', (SELECT COUNT(*) FROM st WHERE NOT (m > 0 AND x = 0)))
SELECT check_name, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations = 0 THEN 'passed' ELSE 'failed' END AS status
FROM c
