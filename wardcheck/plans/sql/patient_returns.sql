WITH judged AS (
  SELECT v.*, EXISTS (SELECT 1 FROM visits w WHERE w.patient_id = v.patient_id AND w.visit_timestamp > v.visit_timestamp
                      AND w.visit_timestamp <= v.visit_timestamp + INTERVAL 30 DAY) AS returned
  FROM visits v)
SELECT facility_id, strftime(visit_timestamp, '%Y-%m') AS visit_month, count(*) AS visits,
       count(*) FILTER (WHERE returned) AS returned_visits
FROM judged GROUP BY 1, 2
