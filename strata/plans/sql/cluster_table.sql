-- The session fact as written by the clustered writer.
SELECT * FROM {{fact_sessions}}
