-- Distinct versions per staged patient id and whether the target row matches none of them.
WITH v AS (SELECT DISTINCT * FROM src_generated_patients),
c AS (SELECT patient_id, COUNT(*) AS versions FROM v GROUP BY 1),
k AS (SELECT DISTINCT external_id FROM patients),
m AS (
  SELECT DISTINCT v.patient_id FROM v JOIN patients t ON v.patient_id = t.external_id
  AND v.first_name IS NOT DISTINCT FROM t.first_name AND v.last_name IS NOT DISTINCT FROM t.last_name
  AND v.date_of_birth IS NOT DISTINCT FROM t.date_of_birth AND v.address IS NOT DISTINCT FROM t.address)
SELECT c.patient_id, c.versions, k.external_id IS NOT NULL AS in_target,
       k.external_id IS NOT NULL AND m.patient_id IS NULL AS differs_from_target
FROM c LEFT JOIN k ON c.patient_id = k.external_id LEFT JOIN m ON c.patient_id = m.patient_id
