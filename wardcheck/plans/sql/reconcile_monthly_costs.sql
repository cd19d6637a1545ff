-- Costs per month as staged, rejected and loaded.  New dimension rows have no id yet, so no
-- loaded visit can refer to them.
WITH f AS (
  SELECT external_id, id FROM facilities
  UNION ALL
  SELECT facility_id, NULL FROM src_generated_facilities
  WHERE facility_id NOT IN (SELECT external_id FROM facilities WHERE external_id IS NOT NULL)
    AND length(facility_name) <= 100 AND length(facility_type) <= 50 AND length(city) <= 50
    AND length(state) <= 50 AND address IS NOT NULL),
p AS (
  SELECT external_id, id FROM patients
  UNION ALL
  SELECT patient_id, NULL FROM src_generated_patients
  WHERE patient_id NOT IN (SELECT external_id FROM patients WHERE external_id IS NOT NULL)
    AND length(first_name) <= 50 AND length(last_name) <= 50 AND date_of_birth IS NOT NULL AND address IS NOT NULL),
staged AS (
  SELECT *, strftime(visit_timestamp, '%Y-%m') AS visit_month,
         COALESCE(facility_id IN (SELECT external_id FROM f WHERE external_id IS NOT NULL), FALSE)
         AND COALESCE(patient_id IN (SELECT external_id FROM p WHERE external_id IS NOT NULL), FALSE)
         AND treatment_cost IS NOT NULL AND duration_minutes IS NOT NULL AS valid
  FROM src_generated_visits WHERE visit_timestamp < TIMESTAMP '2027-01-01 00:00:00'),
loaded AS (
  SELECT strftime(visit_timestamp, '%Y-%m') AS visit_month, treatment_cost FROM visits
  UNION ALL
  SELECT s.visit_month, s.treatment_cost
  FROM staged s JOIN f ON s.facility_id = f.external_id JOIN p ON s.patient_id = p.external_id
  WHERE s.valid AND NOT EXISTS (
    SELECT 1 FROM visits v
    WHERE v.facility_id = f.id AND v.patient_id = p.id AND v.visit_timestamp = s.visit_timestamp)),
a AS (
  SELECT visit_month, COUNT(*) AS staged_rows, SUM(treatment_cost) AS staged_cost,
         COUNT(*) FILTER (NOT valid) AS rejected_rows, SUM(treatment_cost) FILTER (NOT valid) AS rejected_cost
  FROM staged GROUP BY 1),
b AS (SELECT visit_month, COUNT(*) AS loaded_rows, SUM(treatment_cost) AS loaded_cost FROM loaded GROUP BY 1)
SELECT visit_month, COALESCE(staged_rows, 0) AS staged_rows, COALESCE(staged_cost, 0) AS staged_cost,
       COALESCE(rejected_rows, 0) AS rejected_rows, COALESCE(rejected_cost, 0) AS rejected_cost,
       COALESCE(loaded_rows, 0) AS loaded_rows, COALESCE(loaded_cost, 0) AS loaded_cost,
       COALESCE(loaded_cost, 0) - (COALESCE(staged_cost, 0) - COALESCE(rejected_cost, 0)) AS cost_gap
FROM a FULL JOIN b USING (visit_month)
