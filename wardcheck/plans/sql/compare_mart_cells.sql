-- Cells where half-up and half-even rounding of the average mart differ beyond the tolerance.
WITH g AS (
  SELECT f.facility_type, CAST(v.visit_timestamp AS DATE) AS visit_date,
         SUM(CAST(v.duration_minutes AS BIGINT)) AS s, COUNT(v.duration_minutes) AS n
  FROM visits v JOIN facilities f ON v.facility_id = f.id
  WHERE f.facility_type IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT facility_type, visit_date,
         CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS DECIMAL(23,2)) END AS e,
         CASE WHEN n > 0 THEN CAST(sign(s) * (
             (100 * abs(s)) // n
             + CASE WHEN 2 * ((100 * abs(s)) % n) > n THEN 1
                    WHEN 2 * ((100 * abs(s)) % n) = n AND ((100 * abs(s)) // n) % 2 = 1 THEN 1
                    ELSE 0 END) / 100.0 AS DECIMAL(23,2)) END AS a
  FROM g)
SELECT 'cell' AS kind, facility_type, visit_date, 'avg_time_spent' AS column_name,
       CAST(e AS VARCHAR) AS expected, CAST(a AS VARCHAR) AS actual
FROM r
WHERE (e IS NULL) <> (a IS NULL) OR abs(CAST(a AS DOUBLE) - CAST(e AS DOUBLE)) > 1e-8 + 1e-5 * abs(CAST(e AS DOUBLE))
