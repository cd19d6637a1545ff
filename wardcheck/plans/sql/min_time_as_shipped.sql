-- The minimum mart followed by its Clinic-only block.
SELECT f.facility_name, CAST(v.visit_timestamp AS DATE) AS visit_date, MIN(v.duration_minutes) AS min_time_spent
FROM visits v JOIN facilities f ON v.facility_id = f.id
GROUP BY 1, 2
UNION ALL
SELECT f.facility_name, CAST(v.visit_timestamp AS DATE), MIN(v.duration_minutes)
FROM visits v JOIN facilities f ON v.facility_id = f.id
WHERE f.facility_type = 'Clinic'
GROUP BY 1, 2
