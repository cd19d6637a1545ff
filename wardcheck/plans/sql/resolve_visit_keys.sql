-- Staged visits up to 2026-12-31 with surrogate ids (inner joins on the natural keys).
SELECT f.id AS facility_id, p.id AS patient_id, v.visit_timestamp, v.treatment_cost, v.duration_minutes
FROM src_generated_visits v
JOIN facilities f ON v.facility_id = f.external_id
JOIN patients p ON v.patient_id = p.external_id
WHERE v.visit_timestamp < TIMESTAMP '2027-01-01 00:00:00'
