-- Staged facility types outside the allowed list; null fails.
SELECT facility_type, COUNT(*) AS rows
FROM src_generated_facilities
WHERE facility_type IS NULL OR facility_type NOT IN ('Hospital', 'Clinic', 'Urgent Care', 'Specialty Center')
GROUP BY 1
