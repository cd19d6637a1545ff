-- Positions where the roster's columns differ from the stored schema rule.
WITH e AS (
  SELECT CAST(generate_subscripts(allowed_values, 1) AS INTEGER) AS position, unnest(allowed_values) AS expected
  FROM quality_rules WHERE dataset = 'roster' AND check_name = 'schema'),
a AS (SELECT * FROM (VALUES (1, 'id'), (2, 'name'), (3, 'age'), (4, 'email'), (5, 'is_active')) t(position, actual))
SELECT coalesce(e.position, a.position) AS position, e.expected, a.actual
FROM e FULL JOIN a ON e.position = a.position
WHERE e.expected IS DISTINCT FROM a.actual
