-- Average mart rows of the seven days ending at its latest date, newest first, types descending.
WITH g AS (
  SELECT f.facility_type, CAST(v.visit_timestamp AS DATE) AS visit_date,
         SUM(CAST(v.duration_minutes AS BIGINT)) AS s, COUNT(v.duration_minutes) AS n
  FROM visits v JOIN facilities f ON v.facility_id = f.id
  WHERE f.facility_type IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT facility_type, visit_date,
         CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS DECIMAL(23,2)) END AS avg_time_spent
  FROM g),
w AS (SELECT * FROM m WHERE visit_date >= (SELECT MAX(visit_date) FROM m) - INTERVAL 6 DAY)
SELECT row_number() OVER (ORDER BY visit_date DESC, facility_type DESC) AS report_rank, facility_type,
       strftime(visit_date, '%Y-%m-%d') AS visit_date, avg_time_spent
FROM w
