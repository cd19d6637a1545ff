-- Size, span and missing measures of the staged visits.
SELECT COUNT(*) AS row_count, MIN(visit_timestamp) AS first_visit, MAX(visit_timestamp) AS last_visit,
       COUNT(*) FILTER (WHERE facility_id IS NULL) AS null_facility_id,
       COUNT(*) FILTER (WHERE treatment_cost IS NULL) AS null_treatment_cost,
       COUNT(*) FILTER (WHERE duration_minutes IS NULL) AS null_duration_minutes
FROM src_generated_visits
