-- Per subscriber and UTC day over first-received copies of each record.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, radius_user_name,
       count(*)::BIGINT AS records,
       count(*) FILTER (WHERE http_reply_code BETWEEN 200 AND 299)::BIGINT AS hits,
       sum(transaction_uplink_bytes)::BIGINT AS uplink_bytes,
       sum(transaction_downlink_bytes)::BIGINT AS downlink_bytes,
       (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS total_bytes,
       count(DISTINCT CASE WHEN coalesce(split_part(http_url, '/', 3), '') <> '' THEN coalesce(split_part(http_url, '/', 3), '') END)::BIGINT AS domains,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM (SELECT * FROM edr_logs QUALIFY row_number() OVER (PARTITION BY edr_id ORDER BY ingest_time, source_file, event_time, hour, minute, radius_user_name, ggsn_ip, http_url, http_content_type, http_reply_code, transaction_uplink_bytes, transaction_downlink_bytes) = 1)
WHERE radius_user_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
