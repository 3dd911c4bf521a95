-- How often subscribers go from one domain straight to another within 30 minutes.
WITH r AS (
  SELECT radius_user_name, event_time, edr_id, split_part(http_url, '/', 3) AS d FROM (SELECT * FROM edr_logs QUALIFY row_number() OVER (PARTITION BY edr_id ORDER BY ingest_time, source_file, event_time, hour, minute, radius_user_name, ggsn_ip, http_url, http_content_type, http_reply_code, transaction_uplink_bytes, transaction_downlink_bytes) = 1)
  WHERE event_time IS NOT NULL AND radius_user_name IS NOT NULL AND coalesce(split_part(http_url, '/', 3), '') <> ''
), s AS (
  SELECT radius_user_name, d AS to_domain, lag(d) OVER w AS from_domain, event_time - lag(event_time) OVER w AS apart
  FROM r WINDOW w AS (PARTITION BY radius_user_name ORDER BY event_time, edr_id)
), t AS (
  SELECT from_domain, to_domain, count(*) AS transitions, count(DISTINCT radius_user_name) AS subscribers
  FROM s WHERE from_domain <> to_domain AND apart <= INTERVAL 30 MINUTE GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_domain) * 100 FROM t
