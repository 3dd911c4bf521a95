-- Per hour, top-10 subscribers by upload, download and total bytes; ties kept.
WITH s AS (
  SELECT hour, radius_user_name AS n,
         sum(transaction_uplink_bytes) AS up, sum(transaction_downlink_bytes) AS down
  FROM edr_logs WHERE hour IS NOT NULL GROUP BY ALL
), r AS (
  SELECT hour, n,
         rank() OVER (PARTITION BY hour ORDER BY up DESC NULLS LAST) AS ru,
         rank() OVER (PARTITION BY hour ORDER BY down DESC NULLS LAST) AS rd,
         rank() OVER (PARTITION BY hour ORDER BY up + down DESC NULLS LAST) AS rt
  FROM s
)
SELECT hour,
  coalesce(list(n ORDER BY ru, n) FILTER (WHERE ru <= 10 AND n IS NOT NULL), []) AS top10Subscribers_uploadBytes,
  coalesce(list(n ORDER BY rd, n) FILTER (WHERE rd <= 10 AND n IS NOT NULL), []) AS top10Subscribers_downloadBytes,
  coalesce(list(n ORDER BY rt, n) FILTER (WHERE rt <= 10 AND n IS NOT NULL), []) AS top10Subscribers_totalBytes
FROM r GROUP BY hour
