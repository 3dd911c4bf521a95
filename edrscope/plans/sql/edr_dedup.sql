-- One row per record id: the first-received copy.
SELECT * FROM (SELECT * FROM edr_logs QUALIFY row_number() OVER (PARTITION BY edr_id ORDER BY ingest_time, source_file, event_time, hour, minute, radius_user_name, ggsn_ip, http_url, http_content_type, http_reply_code, transaction_uplink_bytes, transaction_downlink_bytes) = 1)
