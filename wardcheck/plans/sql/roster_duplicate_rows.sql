-- Roster rows occurring more than once.
SELECT id, name, age, email, is_active, COUNT(*) AS copies FROM roster GROUP BY ALL HAVING COUNT(*) > 1
