-- Sessions per subscriber: a gap of more than thirty minutes starts a new one.
WITH d AS (
  SELECT * FROM (SELECT * FROM edr_logs QUALIFY row_number() OVER (PARTITION BY edr_id ORDER BY ingest_time, source_file, event_time, hour, minute, radius_user_name, ggsn_ip, http_url, http_content_type, http_reply_code, transaction_uplink_bytes, transaction_downlink_bytes) = 1) WHERE radius_user_name IS NOT NULL AND event_time IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM d WINDOW w AS (PARTITION BY radius_user_name ORDER BY event_time)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY radius_user_name ORDER BY event_time
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT radius_user_name, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS records,
       (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS total_bytes,
       count(DISTINCT CASE WHEN coalesce(split_part(http_url, '/', 3), '') <> '' THEN coalesce(split_part(http_url, '/', 3), '') END)::BIGINT AS domains
FROM s GROUP BY radius_user_name, sid
