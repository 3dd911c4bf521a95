-- Per UTC day, the top one percent of subscribers by total bytes; ties kept.
WITH s AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, radius_user_name,
         (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS total_bytes
  FROM (SELECT * FROM edr_logs QUALIFY row_number() OVER (PARTITION BY edr_id ORDER BY ingest_time, source_file, event_time, hour, minute, radius_user_name, ggsn_ip, http_url, http_content_type, http_reply_code, transaction_uplink_bytes, transaction_downlink_bytes) = 1)
  WHERE radius_user_name IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, (rank() OVER (PARTITION BY event_date ORDER BY total_bytes DESC NULLS LAST))::INT AS rank,
         (count(*) OVER (PARTITION BY event_date))::BIGINT AS subscribers
  FROM s
)
SELECT * FROM r WHERE rank <= ceil(subscribers / 100.0)
