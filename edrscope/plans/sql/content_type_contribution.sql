-- Each content category's rounded share of its domain's bytes per (hour, minute).
WITH rows AS (
  SELECT hour, minute, coalesce(split_part(http_url, '/', 3), '') AS domain_name, CASE WHEN http_content_type IS NULL THEN '' WHEN starts_with(http_content_type, 'application/') THEN CASE WHEN contains(http_content_type, 'javascript') THEN 'javascript' WHEN contains(http_content_type, 'json') THEN 'json' WHEN contains(http_content_type, 'xml') THEN 'xml' WHEN contains(http_content_type, 'woff') THEN 'woff font' WHEN contains(http_content_type, 'protobuf') THEN 'protobuffer' WHEN contains(http_content_type, 'octet') THEN 'binary stream' WHEN contains(http_content_type, 'zip') THEN 'zip' WHEN contains(http_content_type, 'encoded') THEN 'encoded url' ELSE '' END ELSE split_part(http_content_type, '/', 1) END AS content_category,
         transaction_uplink_bytes AS up, transaction_downlink_bytes AS down
  FROM edr_logs
  WHERE http_reply_code BETWEEN 200 AND 299 AND http_url IS NOT NULL AND http_content_type IS NOT NULL
), cat AS (
  SELECT hour, minute, domain_name, content_category, sum(up) + sum(down) AS t
  FROM rows WHERE domain_name <> '' AND content_category <> '' GROUP BY ALL
), tot AS (
  SELECT *, sum(t) OVER (PARTITION BY hour, minute, domain_name) AS total FROM cat
), pre AS (
  SELECT hour, minute, domain_name, content_category,
       t::DOUBLE / nullif(total, 0) * 100 AS _p_contribution_per_domain,
       total::BIGINT AS tonnage_per_domain
FROM tot
)
SELECT hour, minute, domain_name, content_category, (CASE WHEN abs(_p_contribution_per_domain::VARCHAR::DECIMAL(38,20) * 100) % 2 = 0.5 THEN trunc(_p_contribution_per_domain::VARCHAR::DECIMAL(38,20), 2)
             ELSE round(_p_contribution_per_domain::VARCHAR::DECIMAL(38,20), 2) END)::DECIMAL(9,2)::DOUBLE AS contribution_per_domain, tonnage_per_domain
FROM pre
