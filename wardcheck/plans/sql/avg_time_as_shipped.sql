-- The average mart with the planted time bound and type list.
WITH g AS (
  SELECT f.facility_type, CAST(v.visit_timestamp AS DATE) AS visit_date,
         SUM(CAST(v.duration_minutes AS BIGINT)) AS s, COUNT(v.duration_minutes) AS n
  FROM visits v JOIN facilities f ON v.facility_id = f.id
  WHERE v.visit_timestamp > TIMESTAMP '2000-11-01 00:00:00'
    AND f.facility_type IN ('Hospital', 'Clinic', 'Specialty Center')
  GROUP BY 1, 2)
SELECT facility_type, visit_date,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS DECIMAL(23,2)) END
         AS avg_time_spent
FROM g
