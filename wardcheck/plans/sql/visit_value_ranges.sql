-- Staged measures outside their inclusive bounds; nulls pass.
SELECT 'treatment_cost' AS column_name,
       COUNT(*) FILTER (WHERE treatment_cost < 50.00) AS below,
       COUNT(*) FILTER (WHERE treatment_cost > 5000.00) AS above,
       CASE WHEN COUNT(*) FILTER (WHERE treatment_cost < 50.00 OR treatment_cost > 5000.00) = 0
            THEN 'passed' ELSE 'failed' END AS status
FROM src_generated_visits
UNION ALL
SELECT 'duration_minutes',
       COUNT(*) FILTER (WHERE duration_minutes < 15),
       COUNT(*) FILTER (WHERE duration_minutes > 60),
       CASE WHEN COUNT(*) FILTER (WHERE duration_minutes < 15 OR duration_minutes > 60) = 0
            THEN 'passed' ELSE 'failed' END
FROM src_generated_visits
