-- Distinct application content types in the log with their keyword category.
SELECT DISTINCT http_content_type, CASE WHEN http_content_type IS NULL THEN '' WHEN starts_with(http_content_type, 'application/') THEN CASE WHEN contains(http_content_type, 'javascript') THEN 'javascript' WHEN contains(http_content_type, 'json') THEN 'json' WHEN contains(http_content_type, 'xml') THEN 'xml' WHEN contains(http_content_type, 'woff') THEN 'woff font' WHEN contains(http_content_type, 'protobuf') THEN 'protobuffer' WHEN contains(http_content_type, 'octet') THEN 'binary stream' WHEN contains(http_content_type, 'zip') THEN 'zip' WHEN contains(http_content_type, 'encoded') THEN 'encoded url' ELSE '' END ELSE split_part(http_content_type, '/', 1) END AS content_category
FROM edr_logs
WHERE starts_with(http_content_type, 'application/') AND (CASE WHEN http_content_type IS NULL THEN '' WHEN starts_with(http_content_type, 'application/') THEN CASE WHEN contains(http_content_type, 'javascript') THEN 'javascript' WHEN contains(http_content_type, 'json') THEN 'json' WHEN contains(http_content_type, 'xml') THEN 'xml' WHEN contains(http_content_type, 'woff') THEN 'woff font' WHEN contains(http_content_type, 'protobuf') THEN 'protobuffer' WHEN contains(http_content_type, 'octet') THEN 'binary stream' WHEN contains(http_content_type, 'zip') THEN 'zip' WHEN contains(http_content_type, 'encoded') THEN 'encoded url' ELSE '' END ELSE split_part(http_content_type, '/', 1) END) <> ''
