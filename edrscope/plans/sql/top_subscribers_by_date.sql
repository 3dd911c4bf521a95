-- Per UTC date and hour, the ten subscribers with most total bytes; ties kept.
WITH s AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, hour(timezone('UTC', event_time))::INT AS hour, radius_user_name AS n,
         sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes) AS total
  FROM edr_logs WHERE event_time IS NOT NULL GROUP BY ALL
), r AS (SELECT *, rank() OVER (PARTITION BY event_date, hour ORDER BY total DESC NULLS LAST) AS rt FROM s)
SELECT event_date, hour,
       coalesce(list(n ORDER BY rt, n) FILTER (WHERE rt <= 10 AND n IS NOT NULL), []) AS top10_by_total
FROM r GROUP BY event_date, hour
