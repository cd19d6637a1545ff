-- Roster rows whose e-mail is missing or not word@word.word as a whole.
SELECT * FROM roster
WHERE email IS NULL OR NOT regexp_full_match(email, '[\pL\pN_.\-]+@[\pL\pN_.\-]+\.[\pL\pN_]+')
