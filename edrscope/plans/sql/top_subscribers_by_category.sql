-- Per hour and content category, top-5 subscribers by upload, download and hits; ties kept.
WITH c AS (
  SELECT hour, CASE WHEN http_content_type IS NULL THEN '' WHEN starts_with(http_content_type, 'application/') THEN CASE WHEN contains(http_content_type, 'javascript') THEN 'javascript' WHEN contains(http_content_type, 'json') THEN 'json' WHEN contains(http_content_type, 'xml') THEN 'xml' WHEN contains(http_content_type, 'woff') THEN 'woff font' WHEN contains(http_content_type, 'protobuf') THEN 'protobuffer' WHEN contains(http_content_type, 'octet') THEN 'binary stream' WHEN contains(http_content_type, 'zip') THEN 'zip' WHEN contains(http_content_type, 'encoded') THEN 'encoded url' ELSE '' END ELSE split_part(http_content_type, '/', 1) END AS content_category, radius_user_name AS n,
         transaction_uplink_bytes AS up, transaction_downlink_bytes AS down
  FROM edr_logs
  WHERE hour IS NOT NULL AND http_reply_code BETWEEN 200 AND 299 AND http_content_type IS NOT NULL
), s AS (
  SELECT hour, content_category, n, sum(up) AS up, sum(down) AS down, count(*) AS hits
  FROM c WHERE content_category <> '' GROUP BY ALL
), r AS (
  SELECT hour, content_category, n,
         rank() OVER (PARTITION BY hour, content_category ORDER BY up DESC NULLS LAST) AS ru,
         rank() OVER (PARTITION BY hour, content_category ORDER BY down DESC NULLS LAST) AS rd,
         rank() OVER (PARTITION BY hour, content_category ORDER BY hits DESC NULLS LAST) AS rh
  FROM s
)
SELECT hour, content_category,
  coalesce(list(n ORDER BY ru, n) FILTER (WHERE ru <= 5 AND n IS NOT NULL), []) AS top10Subscriber_uploadBytes,
  coalesce(list(n ORDER BY rd, n) FILTER (WHERE rd <= 5 AND n IS NOT NULL), []) AS top10Subscriber_downloadBytes,
  coalesce(list(n ORDER BY rh, n) FILTER (WHERE rh <= 5 AND n IS NOT NULL), []) AS top10Subscriber_hits
FROM r GROUP BY hour, content_category
