-- Staged rows breaking not-null or character limits, per table, rule and column.
WITH r AS (
  SELECT 'src_generated_facilities' AS table_name, 'not_null' AS rule, 'facility_id' AS column_name,
         COUNT(*) FILTER (WHERE facility_id IS NULL) AS violations FROM src_generated_facilities
  UNION ALL SELECT 'src_generated_facilities', 'not_null', 'facility_name', COUNT(*) FILTER (WHERE facility_name IS NULL) FROM src_generated_facilities
  UNION ALL SELECT 'src_generated_facilities', 'not_null', 'facility_type', COUNT(*) FILTER (WHERE facility_type IS NULL) FROM src_generated_facilities
  UNION ALL SELECT 'src_generated_facilities', 'not_null', 'address', COUNT(*) FILTER (WHERE address IS NULL) FROM src_generated_facilities
  UNION ALL SELECT 'src_generated_facilities', 'not_null', 'city', COUNT(*) FILTER (WHERE city IS NULL) FROM src_generated_facilities
  UNION ALL SELECT 'src_generated_facilities', 'not_null', 'state', COUNT(*) FILTER (WHERE state IS NULL) FROM src_generated_facilities
  UNION ALL SELECT 'src_generated_facilities', 'max_length', 'facility_name', COUNT(*) FILTER (WHERE length(facility_name) > 100) FROM src_generated_facilities
  UNION ALL SELECT 'src_generated_facilities', 'max_length', 'facility_type', COUNT(*) FILTER (WHERE length(facility_type) > 50) FROM src_generated_facilities
  UNION ALL SELECT 'src_generated_facilities', 'max_length', 'city', COUNT(*) FILTER (WHERE length(city) > 50) FROM src_generated_facilities
  UNION ALL SELECT 'src_generated_facilities', 'max_length', 'state', COUNT(*) FILTER (WHERE length(state) > 50) FROM src_generated_facilities
  UNION ALL SELECT 'src_generated_patients', 'not_null', 'patient_id', COUNT(*) FILTER (WHERE patient_id IS NULL) FROM src_generated_patients
  UNION ALL SELECT 'src_generated_patients', 'not_null', 'first_name', COUNT(*) FILTER (WHERE first_name IS NULL) FROM src_generated_patients
  UNION ALL SELECT 'src_generated_patients', 'not_null', 'last_name', COUNT(*) FILTER (WHERE last_name IS NULL) FROM src_generated_patients
  UNION ALL SELECT 'src_generated_patients', 'not_null', 'date_of_birth', COUNT(*) FILTER (WHERE date_of_birth IS NULL) FROM src_generated_patients
  UNION ALL SELECT 'src_generated_patients', 'not_null', 'address', COUNT(*) FILTER (WHERE address IS NULL) FROM src_generated_patients
  UNION ALL SELECT 'src_generated_patients', 'max_length', 'first_name', COUNT(*) FILTER (WHERE length(first_name) > 50) FROM src_generated_patients
  UNION ALL SELECT 'src_generated_patients', 'max_length', 'last_name', COUNT(*) FILTER (WHERE length(last_name) > 50) FROM src_generated_patients
  UNION ALL SELECT 'src_generated_visits', 'not_null', 'patient_id', COUNT(*) FILTER (WHERE patient_id IS NULL) FROM src_generated_visits
  UNION ALL SELECT 'src_generated_visits', 'not_null', 'facility_id', COUNT(*) FILTER (WHERE facility_id IS NULL) FROM src_generated_visits
  UNION ALL SELECT 'src_generated_visits', 'not_null', 'visit_timestamp', COUNT(*) FILTER (WHERE visit_timestamp IS NULL) FROM src_generated_visits
  UNION ALL SELECT 'src_generated_visits', 'not_null', 'treatment_cost', COUNT(*) FILTER (WHERE treatment_cost IS NULL) FROM src_generated_visits
  UNION ALL SELECT 'src_generated_visits', 'not_null', 'duration_minutes', COUNT(*) FILTER (WHERE duration_minutes IS NULL) FROM src_generated_visits)
SELECT table_name, rule, column_name, violations,
       CASE WHEN violations = 0 THEN 'passed' ELSE 'failed' END AS status
FROM r
