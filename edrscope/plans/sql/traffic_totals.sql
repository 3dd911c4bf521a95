-- Records, hits and bytes per (hour, subscriber).
SELECT hour, radius_user_name,
       count(*)::BIGINT AS records,
       count(*) FILTER (WHERE http_reply_code BETWEEN 200 AND 299)::BIGINT AS hits,
       sum(transaction_uplink_bytes)::BIGINT AS uplink_bytes,
       sum(transaction_downlink_bytes)::BIGINT AS downlink_bytes,
       (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS total_bytes
FROM edr_logs GROUP BY ALL
