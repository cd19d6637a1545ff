-- Rows whose copy counts differ between the correct and as-shipped minimum marts.
WITH e AS (
  SELECT f.facility_name, CAST(v.visit_timestamp AS DATE) AS visit_date, MIN(v.duration_minutes) AS min_time_spent
  FROM visits v JOIN facilities f ON v.facility_id = f.id WHERE f.facility_name IS NOT NULL GROUP BY 1, 2),
a AS (
  SELECT f.facility_name, CAST(v.visit_timestamp AS DATE) AS visit_date, MIN(v.duration_minutes) AS min_time_spent
  FROM visits v JOIN facilities f ON v.facility_id = f.id GROUP BY 1, 2
  UNION ALL
  SELECT f.facility_name, CAST(v.visit_timestamp AS DATE), MIN(v.duration_minutes)
  FROM visits v JOIN facilities f ON v.facility_id = f.id WHERE f.facility_type = 'Clinic' GROUP BY 1, 2),
t AS (SELECT *, 1 AS ec, 0 AS ac FROM e UNION ALL SELECT *, 0, 1 FROM a)
SELECT facility_name, visit_date, min_time_spent, SUM(ec) AS expected_copies, SUM(ac) AS actual_copies
FROM t GROUP BY 1, 2, 3 HAVING SUM(ec) <> SUM(ac)
