-- Log rows matched to every gateway pair with a byte-equal address.
WITH r AS (SELECT name, unnest(rule) AS r FROM ggsn_config),
     c AS (SELECT name, unnest(r.condition) AS c FROM r),
     p AS (SELECT name AS ggsn_name, c.value AS ggsn_ip FROM c)
SELECT e.edr_id, e.ggsn_ip, p.ggsn_name, e.hour, e.transaction_uplink_bytes, e.transaction_downlink_bytes
FROM edr_logs e JOIN p ON e.ggsn_ip = p.ggsn_ip
