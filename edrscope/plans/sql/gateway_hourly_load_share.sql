-- Each gateway's rounded share of the bytes all named gateways carried in the hour.
WITH r AS (SELECT name, unnest(rule) AS r FROM ggsn_config),
     c AS (SELECT name, unnest(r.condition) AS c FROM r),
     p AS (SELECT name AS ggsn_name, c.value AS ggsn_ip FROM c),
g AS (
  SELECT e.hour, p.ggsn_name,
         sum(e.transaction_uplink_bytes) + sum(e.transaction_downlink_bytes) AS tonnage
  FROM edr_logs e JOIN p ON e.ggsn_ip = p.ggsn_ip GROUP BY ALL
), t AS (SELECT *, sum(tonnage) OVER (PARTITION BY hour) AS hour_tonnage FROM g),
s AS (SELECT *, tonnage::DOUBLE / nullif(hour_tonnage, 0) * 100 AS _p FROM t)
SELECT hour, ggsn_name, tonnage::BIGINT AS tonnage, hour_tonnage::BIGINT AS hour_tonnage,
       (CASE WHEN abs(_p::VARCHAR::DECIMAL(38,20) * 100) % 2 = 0.5 THEN trunc(_p::VARCHAR::DECIMAL(38,20), 2) ELSE round(_p::VARCHAR::DECIMAL(38,20), 2) END)::DECIMAL(9,2)::DOUBLE AS share_pct
FROM s
