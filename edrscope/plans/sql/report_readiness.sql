-- When 99 percent of each UTC hour's records had arrived.
WITH r AS (
  SELECT date_trunc('hour', event_time) AS event_hour, ingest_time FROM (SELECT * FROM edr_logs QUALIFY row_number() OVER (PARTITION BY edr_id ORDER BY ingest_time, source_file, event_time, hour, minute, radius_user_name, ggsn_ip, http_url, http_content_type, http_reply_code, transaction_uplink_bytes, transaction_downlink_bytes) = 1) WHERE event_time IS NOT NULL
), s AS (
  SELECT *, count(*) OVER (PARTITION BY event_hour ORDER BY ingest_time) AS seen,
    count(*) OVER (PARTITION BY event_hour) AS n, max(ingest_time) OVER (PARTITION BY event_hour) AS complete_at
  FROM r
)
SELECT event_hour, any_value(n), min(ingest_time), any_value(n) - min(seen), any_value(complete_at)
FROM s WHERE seen * 100 >= n * 99 GROUP BY event_hour
