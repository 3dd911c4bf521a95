-- The nine report columns, rows unchanged.
SELECT hour, minute, radius_user_name, ggsn_ip, http_url, http_content_type, http_reply_code,
       transaction_uplink_bytes, transaction_downlink_bytes
FROM edr_logs
