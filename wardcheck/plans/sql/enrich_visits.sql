-- Visits with facility and patient attributes, keeping dangling references.
SELECT v.id, v.visit_timestamp, v.treatment_cost, v.duration_minutes, f.facility_name, f.facility_type,
       p.first_name, p.last_name
FROM visits v LEFT JOIN facilities f ON v.facility_id = f.id LEFT JOIN patients p ON v.patient_id = p.id
