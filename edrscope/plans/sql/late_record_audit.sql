-- Per collector file, late arrivals relative to event time (late: more than one hour).
SELECT source_file, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE event_time IS NULL)::BIGINT AS null_event_rows,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000)::BIGINT AS late_rows,
       max(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0))::BIGINT AS max_lateness_seconds,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time,
       min(ingest_time) AS first_ingest_time
FROM edr_logs GROUP BY source_file
