-- Traffic per hour and address from addresses no gateway rule lists.
WITH r AS (SELECT name, unnest(rule) AS r FROM ggsn_config),
     c AS (SELECT name, unnest(r.condition) AS c FROM r),
     p AS (SELECT name AS ggsn_name, c.value AS ggsn_ip FROM c)
SELECT hour, ggsn_ip, count(*)::BIGINT AS records,
       (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS total_bytes
FROM edr_logs e
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.ggsn_ip = e.ggsn_ip)
GROUP BY ALL
