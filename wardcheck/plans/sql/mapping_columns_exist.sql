-- Mapping rules naming a source column outside the normalised layer or a target column outside its mart.
WITH src(source_column) AS (VALUES ('id'), ('external_id'), ('facility_name'), ('facility_type'), ('address'),
  ('city'), ('state'), ('first_name'), ('last_name'), ('date_of_birth'), ('facility_id'), ('patient_id'),
  ('visit_timestamp'), ('treatment_cost'), ('duration_minutes')),
tgt(dataset, target_column) AS (VALUES
  ('facility_type_avg_time_spent_per_visit_date', 'facility_type'),
  ('facility_type_avg_time_spent_per_visit_date', 'visit_date'),
  ('facility_type_avg_time_spent_per_visit_date', 'avg_time_spent'),
  ('facility_type_avg_time_spent_per_visit_date', 'partition_date'),
  ('patient_sum_treatment_cost_per_facility_type', 'facility_type'),
  ('patient_sum_treatment_cost_per_facility_type', 'full_name'),
  ('patient_sum_treatment_cost_per_facility_type', 'sum_treatment_cost'),
  ('patient_sum_treatment_cost_per_facility_type', 'facility_type_partition'),
  ('facility_name_min_time_spent_per_visit_date', 'facility_name'),
  ('facility_name_min_time_spent_per_visit_date', 'visit_date'),
  ('facility_name_min_time_spent_per_visit_date', 'min_time_spent'),
  ('facility_name_min_time_spent_per_visit_date', 'partition_date'))
SELECT rule_id, 'source' AS side FROM mapping_rules r
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.source_column = r.source_column)
UNION ALL
SELECT rule_id, 'target' FROM mapping_rules r
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.dataset = r.dataset AND t.target_column = r.target_column)
