-- Records and bytes per hour, gateway name and content category.
WITH r AS (SELECT name, unnest(rule) AS r FROM ggsn_config),
     c AS (SELECT name, unnest(r.condition) AS c FROM r),
     p AS (SELECT name AS ggsn_name, c.value AS ggsn_ip FROM c)
SELECT e.hour, p.ggsn_name,
       CASE WHEN e.http_content_type IS NULL THEN '' WHEN starts_with(e.http_content_type, 'application/') THEN CASE WHEN contains(e.http_content_type, 'javascript') THEN 'javascript' WHEN contains(e.http_content_type, 'json') THEN 'json' WHEN contains(e.http_content_type, 'xml') THEN 'xml' WHEN contains(e.http_content_type, 'woff') THEN 'woff font' WHEN contains(e.http_content_type, 'protobuf') THEN 'protobuffer' WHEN contains(e.http_content_type, 'octet') THEN 'binary stream' WHEN contains(e.http_content_type, 'zip') THEN 'zip' WHEN contains(e.http_content_type, 'encoded') THEN 'encoded url' ELSE '' END ELSE split_part(e.http_content_type, '/', 1) END AS content_category,
       count(*)::BIGINT AS records,
       (sum(e.transaction_uplink_bytes) + sum(e.transaction_downlink_bytes))::BIGINT AS total_bytes
FROM edr_logs e JOIN p ON e.ggsn_ip = p.ggsn_ip
GROUP BY ALL
