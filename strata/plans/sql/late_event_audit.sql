-- Late arrival per event day; lag is ingest time minus event time.
SELECT event_date, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(_ingest_timestamp) - epoch_us(event_timestamp) > 86400000000) AS late_events,
       CAST(floor(max(epoch_us(_ingest_timestamp) - epoch_us(event_timestamp)) / 1000000) AS BIGINT) AS max_lag_seconds,
       count(*) FILTER (WHERE epoch_us(_ingest_timestamp) - epoch_us(event_timestamp) > 86400000000) / count(*) AS late_share
FROM {{stg_events}}
WHERE event_timestamp IS NOT NULL
GROUP BY event_date
