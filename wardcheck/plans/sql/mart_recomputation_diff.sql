-- Rows missing from and unexpected in each as-shipped mart against its recomputation.
WITH avg_g AS (
  SELECT f.facility_type, CAST(v.visit_timestamp AS DATE) AS visit_date,
         SUM(CAST(v.duration_minutes AS BIGINT)) AS s, COUNT(v.duration_minutes) AS n,
         v.visit_timestamp > TIMESTAMP '2000-11-01 00:00:00' AS late
  FROM visits v JOIN facilities f ON v.facility_id = f.id
  GROUP BY 1, 2, 5),
avg_e AS (
  SELECT facility_type, visit_date,
         CASE WHEN SUM(n) > 0 THEN CAST(sign(SUM(s)) * ((200 * abs(SUM(s)) + SUM(n)) // (2 * SUM(n))) / 100.0 AS DECIMAL(23,2)) END AS a
  FROM avg_g WHERE facility_type IS NOT NULL GROUP BY 1, 2),
avg_a AS (
  SELECT facility_type, visit_date,
         CASE WHEN SUM(n) > 0 THEN CAST(sign(SUM(s)) * ((200 * abs(SUM(s)) + SUM(n)) // (2 * SUM(n))) / 100.0 AS DECIMAL(23,2)) END AS a
  FROM avg_g WHERE late AND facility_type IN ('Hospital', 'Clinic', 'Specialty Center') GROUP BY 1, 2),
cost_e AS (
  SELECT f.facility_type,
         regexp_replace(coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, ''),
                        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS full_name,
         SUM(v.treatment_cost) AS c
  FROM visits v JOIN facilities f ON v.facility_id = f.id JOIN patients p ON v.patient_id = p.id
  WHERE f.facility_type IS NOT NULL GROUP BY 1, 2),
cost_a AS (
  SELECT f.facility_type,
         CASE WHEN p.id <= 15 THEN NULL ELSE coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') END AS full_name,
         CASE WHEN f.facility_type = 'Clinic' THEN -SUM(v.treatment_cost) ELSE SUM(v.treatment_cost) END AS c
  FROM visits v JOIN facilities f ON v.facility_id = f.id JOIN patients p ON v.patient_id = p.id GROUP BY 1, 2),
min_e AS (
  SELECT f.facility_name, CAST(v.visit_timestamp AS DATE) AS visit_date, MIN(v.duration_minutes) AS m
  FROM visits v JOIN facilities f ON v.facility_id = f.id WHERE f.facility_name IS NOT NULL GROUP BY 1, 2),
min_a AS (
  SELECT f.facility_name, CAST(v.visit_timestamp AS DATE) AS visit_date, MIN(v.duration_minutes) AS m
  FROM visits v JOIN facilities f ON v.facility_id = f.id GROUP BY 1, 2
  UNION ALL
  SELECT f.facility_name, CAST(v.visit_timestamp AS DATE), MIN(v.duration_minutes)
  FROM visits v JOIN facilities f ON v.facility_id = f.id WHERE f.facility_type = 'Clinic' GROUP BY 1, 2),
d AS (
  SELECT 'facility_type_avg_time_spent_per_visit_date' AS mart, SUM(greatest(e - a, 0)) AS missing_rows,
         SUM(greatest(a - e, 0)) AS unexpected_rows
  FROM (SELECT SUM(e) AS e, SUM(a) AS a FROM (SELECT facility_type, visit_date, a AS v, 1 AS e, 0 AS a FROM avg_e
        UNION ALL SELECT facility_type, visit_date, a, 0, 1 FROM avg_a) GROUP BY facility_type, visit_date, v)
  UNION ALL
  SELECT 'patient_sum_treatment_cost_per_facility_type', SUM(greatest(e - a, 0)), SUM(greatest(a - e, 0))
  FROM (SELECT SUM(e) AS e, SUM(a) AS a FROM (SELECT facility_type, full_name, c, 1 AS e, 0 AS a FROM cost_e
        UNION ALL SELECT facility_type, full_name, c, 0, 1 FROM cost_a) GROUP BY facility_type, full_name, c)
  UNION ALL
  SELECT 'facility_name_min_time_spent_per_visit_date', SUM(greatest(e - a, 0)), SUM(greatest(a - e, 0))
  FROM (SELECT SUM(e) AS e, SUM(a) AS a FROM (SELECT facility_name, visit_date, m, 1 AS e, 0 AS a FROM min_e
        UNION ALL SELECT facility_name, visit_date, m, 0, 1 FROM min_a) GROUP BY facility_name, visit_date, m))
SELECT mart, CAST(coalesce(missing_rows, 0) AS BIGINT) AS missing_rows,
       CAST(coalesce(unexpected_rows, 0) AS BIGINT) AS unexpected_rows,
       CASE WHEN coalesce(missing_rows, 0) + coalesce(unexpected_rows, 0) = 0 THEN 'passed' ELSE 'failed' END AS status
FROM d
