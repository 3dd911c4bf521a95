-- One line per hour of day.
SELECT hour, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE http_reply_code BETWEEN 200 AND 299)::BIGINT AS hits,
       count(DISTINCT radius_user_name)::BIGINT AS subscribers,
       count(DISTINCT CASE WHEN coalesce(split_part(http_url, '/', 3), '') <> '' THEN coalesce(split_part(http_url, '/', 3), '') END)::BIGINT AS domains,
       (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS total_bytes
FROM edr_logs GROUP BY hour
