-- Shortest visit per facility name and day.
SELECT f.facility_name, CAST(v.visit_timestamp AS DATE) AS visit_date, MIN(v.duration_minutes) AS min_time_spent
FROM visits v JOIN facilities f ON v.facility_id = f.id
WHERE f.facility_name IS NOT NULL
GROUP BY 1, 2
