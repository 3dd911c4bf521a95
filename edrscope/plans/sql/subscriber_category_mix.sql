-- Each subscriber's successful bytes per content category, as rounded percentages.
WITH c AS (
  SELECT radius_user_name, CASE WHEN http_content_type IS NULL THEN '' WHEN starts_with(http_content_type, 'application/') THEN CASE WHEN contains(http_content_type, 'javascript') THEN 'javascript' WHEN contains(http_content_type, 'json') THEN 'json' WHEN contains(http_content_type, 'xml') THEN 'xml' WHEN contains(http_content_type, 'woff') THEN 'woff font' WHEN contains(http_content_type, 'protobuf') THEN 'protobuffer' WHEN contains(http_content_type, 'octet') THEN 'binary stream' WHEN contains(http_content_type, 'zip') THEN 'zip' WHEN contains(http_content_type, 'encoded') THEN 'encoded url' ELSE '' END ELSE split_part(http_content_type, '/', 1) END AS content_category,
         sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes) AS tonnage
  FROM edr_logs
  WHERE http_reply_code BETWEEN 200 AND 299 AND radius_user_name IS NOT NULL AND (CASE WHEN http_content_type IS NULL THEN '' WHEN starts_with(http_content_type, 'application/') THEN CASE WHEN contains(http_content_type, 'javascript') THEN 'javascript' WHEN contains(http_content_type, 'json') THEN 'json' WHEN contains(http_content_type, 'xml') THEN 'xml' WHEN contains(http_content_type, 'woff') THEN 'woff font' WHEN contains(http_content_type, 'protobuf') THEN 'protobuffer' WHEN contains(http_content_type, 'octet') THEN 'binary stream' WHEN contains(http_content_type, 'zip') THEN 'zip' WHEN contains(http_content_type, 'encoded') THEN 'encoded url' ELSE '' END ELSE split_part(http_content_type, '/', 1) END) <> ''
  GROUP BY ALL
), t AS (SELECT *, sum(tonnage) OVER (PARTITION BY radius_user_name) AS subscriber_tonnage FROM c),
p AS (SELECT *, tonnage::DOUBLE / nullif(subscriber_tonnage, 0) * 100 AS _p FROM t)
SELECT radius_user_name, content_category, tonnage::BIGINT AS tonnage,
       subscriber_tonnage::BIGINT AS subscriber_tonnage, (CASE WHEN abs(_p::VARCHAR::DECIMAL(38,20) * 100) % 2 = 0.5 THEN trunc(_p::VARCHAR::DECIMAL(38,20), 2) ELSE round(_p::VARCHAR::DECIMAL(38,20), 2) END)::DECIMAL(9,2)::DOUBLE AS share_pct
FROM p
