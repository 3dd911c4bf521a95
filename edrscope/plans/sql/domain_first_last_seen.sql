-- Per domain: records, subscribers, first and last event, distinct UTC days.
SELECT coalesce(split_part(http_url, '/', 3), '') AS domain_name, count(*)::BIGINT AS records,
       count(DISTINCT radius_user_name)::BIGINT AS subscribers,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT CAST(timezone('UTC', event_time) AS DATE))::BIGINT AS days_seen
FROM edr_logs WHERE coalesce(split_part(http_url, '/', 3), '') <> '' GROUP BY ALL
