-- Each content category's rounded share of its hour's bytes.
WITH c AS (
  SELECT hour, CASE WHEN http_content_type IS NULL THEN '' WHEN starts_with(http_content_type, 'application/') THEN CASE WHEN contains(http_content_type, 'javascript') THEN 'javascript' WHEN contains(http_content_type, 'json') THEN 'json' WHEN contains(http_content_type, 'xml') THEN 'xml' WHEN contains(http_content_type, 'woff') THEN 'woff font' WHEN contains(http_content_type, 'protobuf') THEN 'protobuffer' WHEN contains(http_content_type, 'octet') THEN 'binary stream' WHEN contains(http_content_type, 'zip') THEN 'zip' WHEN contains(http_content_type, 'encoded') THEN 'encoded url' ELSE '' END ELSE split_part(http_content_type, '/', 1) END AS content_category,
         sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes) AS tonnage
  FROM edr_logs GROUP BY ALL
), t AS (SELECT *, sum(tonnage) OVER (PARTITION BY hour) AS hour_tonnage FROM c), pre AS (
  SELECT hour, content_category, tonnage::BIGINT AS tonnage, hour_tonnage::BIGINT AS hour_tonnage,
       tonnage::DOUBLE / nullif(hour_tonnage, 0) * 100 AS _p_share_pct
FROM t
)
SELECT hour, content_category, tonnage, hour_tonnage, (CASE WHEN abs(_p_share_pct::VARCHAR::DECIMAL(38,20) * 100) % 2 = 0.5 THEN trunc(_p_share_pct::VARCHAR::DECIMAL(38,20), 2)
             ELSE round(_p_share_pct::VARCHAR::DECIMAL(38,20), 2) END)::DECIMAL(9,2)::DOUBLE AS share_pct
FROM pre
