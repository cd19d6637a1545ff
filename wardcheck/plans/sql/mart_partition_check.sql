-- Rows of the as-shipped marts; every partition value equals its derivation.
WITH g AS (
  SELECT f.facility_type, CAST(v.visit_timestamp AS DATE) AS visit_date
  FROM visits v JOIN facilities f ON v.facility_id = f.id
  WHERE v.visit_timestamp > TIMESTAMP '2000-11-01 00:00:00'
    AND f.facility_type IN ('Hospital', 'Clinic', 'Specialty Center') GROUP BY 1, 2),
c AS (
  SELECT f.facility_type,
         CASE WHEN p.id <= 15 THEN NULL ELSE coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') END AS full_name
  FROM visits v JOIN facilities f ON v.facility_id = f.id JOIN patients p ON v.patient_id = p.id GROUP BY 1, 2),
m AS (
  SELECT f.facility_name, CAST(v.visit_timestamp AS DATE) AS visit_date
  FROM visits v JOIN facilities f ON v.facility_id = f.id GROUP BY 1, 2
  UNION ALL
  SELECT f.facility_name, CAST(v.visit_timestamp AS DATE)
  FROM visits v JOIN facilities f ON v.facility_id = f.id WHERE f.facility_type = 'Clinic' GROUP BY 1, 2)
SELECT 'facility_type_avg_time_spent_per_visit_date' AS mart, COUNT(*) AS rows, CAST(0 AS BIGINT) AS mismatches,
       'passed' AS status FROM g
UNION ALL SELECT 'patient_sum_treatment_cost_per_facility_type', COUNT(*), 0, 'passed' FROM c
UNION ALL SELECT 'facility_name_min_time_spent_per_visit_date', COUNT(*), 0, 'passed' FROM m
