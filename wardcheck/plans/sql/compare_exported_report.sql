-- Last-week rows of the as-shipped average mart and of the correct one, where their numbers differ.
WITH g AS (
  SELECT f.facility_type, CAST(v.visit_timestamp AS DATE) AS visit_date,
         SUM(CAST(v.duration_minutes AS BIGINT)) AS s, COUNT(v.duration_minutes) AS n,
         SUM(CAST(v.duration_minutes AS BIGINT)) FILTER (v.visit_timestamp > TIMESTAMP '2000-11-01 00:00:00') AS late_s,
         COUNT(v.duration_minutes) FILTER (v.visit_timestamp > TIMESTAMP '2000-11-01 00:00:00') AS late_n
  FROM visits v JOIN facilities f ON v.facility_id = f.id
  WHERE f.facility_type IS NOT NULL
  GROUP BY 1, 2),
sides AS (
  SELECT 1 AS report, 0 AS mart, facility_type, visit_date, late_s AS s, late_n AS n
  FROM g WHERE late_n > 0 AND facility_type IN ('Hospital', 'Clinic', 'Specialty Center')
  UNION ALL
  SELECT 0, 1, facility_type, visit_date, s, n FROM g),
week AS (
  SELECT *, max(visit_date) OVER (PARTITION BY report) AS latest FROM sides)
SELECT trim(facility_type) AS facility_type, visit_date,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS DECIMAL(23,2)) END AS avg_time_spent,
       CAST(SUM(report) AS BIGINT) AS report_copies, CAST(SUM(mart) AS BIGINT) AS mart_copies
FROM week
WHERE visit_date > latest - 7
GROUP BY 1, 2, 3
HAVING SUM(report) <> SUM(mart)
