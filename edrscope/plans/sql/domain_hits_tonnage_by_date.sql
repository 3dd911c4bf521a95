-- The domain report keyed by UTC date, hour and minute of the event time.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, hour(timezone('UTC', event_time))::INT AS hour, minute(timezone('UTC', event_time))::INT AS minute,
       coalesce(split_part(http_url, '/', 3), '') AS domain_name, count(*)::BIGINT AS hits,
       (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS total_bytes
FROM edr_logs
WHERE event_time IS NOT NULL AND http_reply_code BETWEEN 200 AND 299 AND coalesce(split_part(http_url, '/', 3), '') <> ''
GROUP BY ALL
