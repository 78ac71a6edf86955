-- Landed events with load time and the read prefix replacing the lineage columns.
SELECT * EXCLUDE (_ingest_timestamp, _source_file), current_timestamp AS _ingest_timestamp,
       'api_events.parquet' AS _source_file
FROM api_events
