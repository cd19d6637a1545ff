-- Target columns of the mapping rules that the published mart lacks.
WITH tgt(dataset, target_column) AS (VALUES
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
SELECT DISTINCT dataset, target_column AS column_name FROM mapping_rules r
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.dataset = r.dataset AND t.target_column = r.target_column)
