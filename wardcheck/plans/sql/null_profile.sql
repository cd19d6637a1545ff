-- Missing values per column of the six staging and normalised tables.
WITH n AS (
SELECT 'src_generated_facilities' AS table_name, 'facility_id' AS column_name, COUNT(*) FILTER (WHERE facility_id IS NULL) AS nulls FROM src_generated_facilities
UNION ALL
SELECT 'src_generated_facilities' AS table_name, 'facility_name' AS column_name, COUNT(*) FILTER (WHERE facility_name IS NULL) AS nulls FROM src_generated_facilities
UNION ALL
SELECT 'src_generated_facilities' AS table_name, 'facility_type' AS column_name, COUNT(*) FILTER (WHERE facility_type IS NULL) AS nulls FROM src_generated_facilities
UNION ALL
SELECT 'src_generated_facilities' AS table_name, 'address' AS column_name, COUNT(*) FILTER (WHERE address IS NULL) AS nulls FROM src_generated_facilities
UNION ALL
SELECT 'src_generated_facilities' AS table_name, 'city' AS column_name, COUNT(*) FILTER (WHERE city IS NULL) AS nulls FROM src_generated_facilities
UNION ALL
SELECT 'src_generated_facilities' AS table_name, 'state' AS column_name, COUNT(*) FILTER (WHERE state IS NULL) AS nulls FROM src_generated_facilities
UNION ALL
SELECT 'src_generated_patients' AS table_name, 'patient_id' AS column_name, COUNT(*) FILTER (WHERE patient_id IS NULL) AS nulls FROM src_generated_patients
UNION ALL
SELECT 'src_generated_patients' AS table_name, 'first_name' AS column_name, COUNT(*) FILTER (WHERE first_name IS NULL) AS nulls FROM src_generated_patients
UNION ALL
SELECT 'src_generated_patients' AS table_name, 'last_name' AS column_name, COUNT(*) FILTER (WHERE last_name IS NULL) AS nulls FROM src_generated_patients
UNION ALL
SELECT 'src_generated_patients' AS table_name, 'date_of_birth' AS column_name, COUNT(*) FILTER (WHERE date_of_birth IS NULL) AS nulls FROM src_generated_patients
UNION ALL
SELECT 'src_generated_patients' AS table_name, 'address' AS column_name, COUNT(*) FILTER (WHERE address IS NULL) AS nulls FROM src_generated_patients
UNION ALL
SELECT 'src_generated_visits' AS table_name, 'patient_id' AS column_name, COUNT(*) FILTER (WHERE patient_id IS NULL) AS nulls FROM src_generated_visits
UNION ALL
SELECT 'src_generated_visits' AS table_name, 'facility_id' AS column_name, COUNT(*) FILTER (WHERE facility_id IS NULL) AS nulls FROM src_generated_visits
UNION ALL
SELECT 'src_generated_visits' AS table_name, 'visit_timestamp' AS column_name, COUNT(*) FILTER (WHERE visit_timestamp IS NULL) AS nulls FROM src_generated_visits
UNION ALL
SELECT 'src_generated_visits' AS table_name, 'treatment_cost' AS column_name, COUNT(*) FILTER (WHERE treatment_cost IS NULL) AS nulls FROM src_generated_visits
UNION ALL
SELECT 'src_generated_visits' AS table_name, 'duration_minutes' AS column_name, COUNT(*) FILTER (WHERE duration_minutes IS NULL) AS nulls FROM src_generated_visits
UNION ALL
SELECT 'facilities' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS nulls FROM facilities
UNION ALL
SELECT 'facilities' AS table_name, 'external_id' AS column_name, COUNT(*) FILTER (WHERE external_id IS NULL) AS nulls FROM facilities
UNION ALL
SELECT 'facilities' AS table_name, 'facility_name' AS column_name, COUNT(*) FILTER (WHERE facility_name IS NULL) AS nulls FROM facilities
UNION ALL
SELECT 'facilities' AS table_name, 'facility_type' AS column_name, COUNT(*) FILTER (WHERE facility_type IS NULL) AS nulls FROM facilities
UNION ALL
SELECT 'facilities' AS table_name, 'address' AS column_name, COUNT(*) FILTER (WHERE address IS NULL) AS nulls FROM facilities
UNION ALL
SELECT 'facilities' AS table_name, 'city' AS column_name, COUNT(*) FILTER (WHERE city IS NULL) AS nulls FROM facilities
UNION ALL
SELECT 'facilities' AS table_name, 'state' AS column_name, COUNT(*) FILTER (WHERE state IS NULL) AS nulls FROM facilities
UNION ALL
SELECT 'patients' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS nulls FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'external_id' AS column_name, COUNT(*) FILTER (WHERE external_id IS NULL) AS nulls FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'first_name' AS column_name, COUNT(*) FILTER (WHERE first_name IS NULL) AS nulls FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'last_name' AS column_name, COUNT(*) FILTER (WHERE last_name IS NULL) AS nulls FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'date_of_birth' AS column_name, COUNT(*) FILTER (WHERE date_of_birth IS NULL) AS nulls FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'address' AS column_name, COUNT(*) FILTER (WHERE address IS NULL) AS nulls FROM patients
UNION ALL
SELECT 'visits' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS nulls FROM visits
UNION ALL
SELECT 'visits' AS table_name, 'facility_id' AS column_name, COUNT(*) FILTER (WHERE facility_id IS NULL) AS nulls FROM visits
UNION ALL
SELECT 'visits' AS table_name, 'patient_id' AS column_name, COUNT(*) FILTER (WHERE patient_id IS NULL) AS nulls FROM visits
UNION ALL
SELECT 'visits' AS table_name, 'visit_timestamp' AS column_name, COUNT(*) FILTER (WHERE visit_timestamp IS NULL) AS nulls FROM visits
UNION ALL
SELECT 'visits' AS table_name, 'treatment_cost' AS column_name, COUNT(*) FILTER (WHERE treatment_cost IS NULL) AS nulls FROM visits
UNION ALL
SELECT 'visits' AS table_name, 'duration_minutes' AS column_name, COUNT(*) FILTER (WHERE duration_minutes IS NULL) AS nulls FROM visits)
SELECT table_name, column_name, nulls, CASE WHEN nulls = 0 THEN 'passed' ELSE 'failed' END AS status FROM n
