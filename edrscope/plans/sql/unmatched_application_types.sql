-- Application content types the dictionary does not list, with their volume.
SELECT http_content_type, count(*)::BIGINT AS records,
       (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS total_bytes,
       CASE WHEN contains(http_content_type, 'javascript') THEN 'javascript' WHEN contains(http_content_type, 'json') THEN 'json' WHEN contains(http_content_type, 'xml') THEN 'xml' WHEN contains(http_content_type, 'woff') THEN 'woff font' WHEN contains(http_content_type, 'protobuf') THEN 'protobuffer' WHEN contains(http_content_type, 'octet') THEN 'binary stream' WHEN contains(http_content_type, 'zip') THEN 'zip' WHEN contains(http_content_type, 'encoded') THEN 'encoded url' ELSE '' END AS keyword_category
FROM edr_logs e
WHERE starts_with(http_content_type, 'application/')
  AND NOT EXISTS (SELECT 1 FROM content_dictionary d WHERE d.http_content_type = e.http_content_type)
GROUP BY ALL
