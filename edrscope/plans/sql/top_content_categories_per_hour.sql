-- Per hour, the five content categories with most successful bytes; ties kept.
WITH c AS (
  SELECT hour, CASE WHEN http_content_type IS NULL THEN '' WHEN starts_with(http_content_type, 'application/') THEN CASE WHEN contains(http_content_type, 'javascript') THEN 'javascript' WHEN contains(http_content_type, 'json') THEN 'json' WHEN contains(http_content_type, 'xml') THEN 'xml' WHEN contains(http_content_type, 'woff') THEN 'woff font' WHEN contains(http_content_type, 'protobuf') THEN 'protobuffer' WHEN contains(http_content_type, 'octet') THEN 'binary stream' WHEN contains(http_content_type, 'zip') THEN 'zip' WHEN contains(http_content_type, 'encoded') THEN 'encoded url' ELSE '' END ELSE split_part(http_content_type, '/', 1) END AS content_category, count(*)::BIGINT AS hits,
         (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS tonnage
  FROM edr_logs WHERE http_reply_code BETWEEN 200 AND 299 AND (CASE WHEN http_content_type IS NULL THEN '' WHEN starts_with(http_content_type, 'application/') THEN CASE WHEN contains(http_content_type, 'javascript') THEN 'javascript' WHEN contains(http_content_type, 'json') THEN 'json' WHEN contains(http_content_type, 'xml') THEN 'xml' WHEN contains(http_content_type, 'woff') THEN 'woff font' WHEN contains(http_content_type, 'protobuf') THEN 'protobuffer' WHEN contains(http_content_type, 'octet') THEN 'binary stream' WHEN contains(http_content_type, 'zip') THEN 'zip' WHEN contains(http_content_type, 'encoded') THEN 'encoded url' ELSE '' END ELSE split_part(http_content_type, '/', 1) END) <> ''
  GROUP BY ALL
), r AS (SELECT *, (rank() OVER (PARTITION BY hour ORDER BY tonnage DESC NULLS LAST))::INT AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
