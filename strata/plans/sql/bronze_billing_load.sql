-- Landed invoice rows unchanged.
SELECT * FROM billing_records
