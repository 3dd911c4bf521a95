-- Each gateway's busiest sixty minutes of every UTC day, every possible start tried.
WITH p AS (
  SELECT DISTINCT name AS ggsn_name, c.value AS ggsn_ip
  FROM (SELECT name, unnest(r.condition) AS c FROM (SELECT name, unnest(rule) AS r FROM ggsn_config)) WHERE name IS NOT NULL
), m AS (
  SELECT ggsn_name, (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
    date_part('hour', event_time AT TIME ZONE 'UTC') * 60 + date_part('minute', event_time AT TIME ZONE 'UTC') AS minute,
    sum(greatest(coalesce(transaction_uplink_bytes, 0), 0) + greatest(coalesce(transaction_downlink_bytes, 0), 0)) AS b
  FROM (SELECT * FROM edr_logs QUALIFY row_number() OVER (PARTITION BY edr_id ORDER BY ingest_time, source_file, event_time, hour, minute, radius_user_name, ggsn_ip, http_url, http_content_type, http_reply_code, transaction_uplink_bytes, transaction_downlink_bytes) = 1) JOIN p USING (ggsn_ip) WHERE event_time IS NOT NULL GROUP BY ALL
), w AS (
  SELECT ggsn_name, event_date, start, sum(CASE WHEN minute BETWEEN start AND start + 59 THEN b ELSE 0 END) AS busy, sum(b) AS day_bytes
  FROM m, range(0, 1381) AS t(start) GROUP BY ALL
)
SELECT ggsn_name, event_date, (event_date + to_minutes(start)) AT TIME ZONE 'UTC', busy::BIGINT, day_bytes::BIGINT
FROM w QUALIFY row_number() OVER (PARTITION BY ggsn_name, event_date ORDER BY busy DESC, start) = 1
