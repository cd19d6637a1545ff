-- Roster rows whose age is missing or outside 0 to 100.
SELECT * FROM roster WHERE age IS NULL OR age < 0 OR age > 100
