-- Surplus copies of whole rows and of natural keys per staging feed.
SELECT 'src_generated_facilities' AS table_name,
       (SELECT COUNT(*) FROM src_generated_facilities)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM src_generated_facilities)) AS duplicate_rows,
       (SELECT COUNT(*) FROM src_generated_facilities)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT facility_id FROM src_generated_facilities)) AS duplicate_keys
UNION ALL
SELECT 'src_generated_patients',
       (SELECT COUNT(*) FROM src_generated_patients)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM src_generated_patients)),
       (SELECT COUNT(*) FROM src_generated_patients)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT patient_id FROM src_generated_patients))
UNION ALL
SELECT 'src_generated_visits',
       (SELECT COUNT(*) FROM src_generated_visits)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM src_generated_visits)),
       (SELECT COUNT(*) FROM src_generated_visits)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT patient_id, facility_id, visit_timestamp
                                  FROM src_generated_visits))
