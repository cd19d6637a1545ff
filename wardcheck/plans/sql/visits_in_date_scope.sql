-- Staged visits on or before 2009-12-31.
SELECT * FROM src_generated_visits WHERE visit_timestamp < TIMESTAMP '2010-01-01 00:00:00'
