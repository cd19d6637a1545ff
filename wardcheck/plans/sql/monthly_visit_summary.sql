SELECT v.facility_id, any_value(f.facility_name) AS facility_name, strftime(v.visit_timestamp, '%Y-%m') AS visit_month,
       count(*) AS visits, sum(v.treatment_cost) AS total_cost, count(DISTINCT v.patient_id) AS distinct_patients
FROM visits v LEFT JOIN facilities f ON f.id = v.facility_id
GROUP BY v.facility_id, strftime(v.visit_timestamp, '%Y-%m')
