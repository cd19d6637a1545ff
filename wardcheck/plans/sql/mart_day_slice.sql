-- The minimum mart's rows of 2009-12-31 with their partition value.
SELECT f.facility_name, CAST(v.visit_timestamp AS DATE) AS visit_date, MIN(v.duration_minutes) AS min_time_spent,
       strftime(CAST(v.visit_timestamp AS DATE), '%Y-%m') AS partition_date
FROM visits v JOIN facilities f ON v.facility_id = f.id
WHERE f.facility_name IS NOT NULL AND CAST(v.visit_timestamp AS DATE) = DATE '2009-12-31'
GROUP BY 1, 2, 4
