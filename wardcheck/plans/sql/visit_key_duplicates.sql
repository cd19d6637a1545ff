-- Merge keys held by more than one normalised visit.
SELECT patient_id, facility_id, visit_timestamp, COUNT(*) AS copies
FROM visits GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
