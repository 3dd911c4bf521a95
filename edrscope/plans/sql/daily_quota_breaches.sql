-- When each subscriber's bytes of a UTC day first exceeded 1,000,000.
WITH r AS (
  SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, radius_user_name, event_time, greatest(coalesce(transaction_uplink_bytes, 0), 0) + greatest(coalesce(transaction_downlink_bytes, 0), 0) AS b
  FROM (SELECT * FROM edr_logs QUALIFY row_number() OVER (PARTITION BY edr_id ORDER BY ingest_time, source_file, event_time, hour, minute, radius_user_name, ggsn_ip, http_url, http_content_type, http_reply_code, transaction_uplink_bytes, transaction_downlink_bytes) = 1) WHERE event_time IS NOT NULL AND radius_user_name IS NOT NULL
), s AS (
  SELECT *, sum(b) OVER (PARTITION BY event_date, radius_user_name ORDER BY event_time) AS running,
    count(*) OVER (PARTITION BY event_date, radius_user_name ORDER BY event_time) AS seen,
    count(*) OVER (PARTITION BY event_date, radius_user_name) AS n,
    sum(b) OVER (PARTITION BY event_date, radius_user_name) AS day_bytes
  FROM r
)
SELECT event_date, radius_user_name, min(event_time), min(running)::BIGINT, (any_value(n) - min(seen))::BIGINT,
  any_value(day_bytes)::BIGINT
FROM s WHERE running > 1000000 GROUP BY event_date, radius_user_name
