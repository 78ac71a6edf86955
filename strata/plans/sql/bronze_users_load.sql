-- Landed user rows unchanged.
SELECT * FROM user_records
