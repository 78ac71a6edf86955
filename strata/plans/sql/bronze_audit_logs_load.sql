-- Landed audit lines unchanged, with their UTC log date.
SELECT *, CAST(timezone('UTC', log_timestamp) AS DATE) AS log_date FROM audit_records
