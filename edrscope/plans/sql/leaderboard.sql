-- Per hour, top-10 domains by hits, downlink bytes and total bytes; ties kept.
WITH s AS (
  SELECT hour, coalesce(split_part(http_url, '/', 3), '') AS d, count(*) AS hits, sum(transaction_downlink_bytes) AS down,
         sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes) AS total
  FROM edr_logs
  WHERE hour IS NOT NULL AND http_reply_code BETWEEN 200 AND 299 AND coalesce(split_part(http_url, '/', 3), '') <> ''
  GROUP BY ALL
), r AS (
  SELECT hour, d,
         rank() OVER (PARTITION BY hour ORDER BY hits DESC NULLS LAST) AS rh,
         rank() OVER (PARTITION BY hour ORDER BY down DESC NULLS LAST) AS rd,
         rank() OVER (PARTITION BY hour ORDER BY total DESC NULLS LAST) AS rt
  FROM s
)
SELECT hour,
  coalesce(list(d ORDER BY rh, d) FILTER (WHERE rh <= 10), []) AS top_domains_by_hits,
  coalesce(list(d ORDER BY rd, d) FILTER (WHERE rd <= 10), []) AS top_domains_by_downlink,
  coalesce(list(d ORDER BY rt, d) FILTER (WHERE rt <= 10), []) AS top_domains_by_total
FROM r GROUP BY hour
