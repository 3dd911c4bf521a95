-- Gateway-hours more than three population deviations from that gateway's mean at that hour.
WITH r AS (SELECT name, unnest(rule) AS r FROM ggsn_config),
     c AS (SELECT name, unnest(r.condition) AS c FROM r),
     p AS (SELECT name AS ggsn_name, c.value AS ggsn_ip FROM c),
g AS (
  SELECT p.ggsn_name, CAST(timezone('UTC', e.event_time) AS DATE) AS event_date,
         hour(timezone('UTC', e.event_time))::INT AS hour,
         (coalesce(sum(e.transaction_uplink_bytes), 0) + coalesce(sum(e.transaction_downlink_bytes), 0))::BIGINT AS tonnage
  FROM edr_logs e JOIN p ON e.ggsn_ip = p.ggsn_ip
  WHERE e.event_time IS NOT NULL GROUP BY ALL
), s AS (
  SELECT *, avg(tonnage) OVER w AS mean, stddev_pop(tonnage) OVER w AS sd
  FROM g WINDOW w AS (PARTITION BY ggsn_name, hour)
)
SELECT ggsn_name, event_date, hour, tonnage, mean, (tonnage - mean) / sd AS z
FROM s WHERE sd > 0 AND abs(tonnage - mean) > 3 * sd
