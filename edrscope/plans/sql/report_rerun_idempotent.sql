-- The domain report written twice with partition replacement: every row once.
WITH r AS (
  SELECT hour, minute, coalesce(split_part(http_url, '/', 3), '') AS domain_name, count(*)::BIGINT AS hits,
         (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS total_bytes
  FROM edr_logs WHERE http_reply_code BETWEEN 200 AND 299 AND coalesce(split_part(http_url, '/', 3), '') <> '' GROUP BY ALL
)
SELECT domain_name, hits, total_bytes, hour, minute FROM r
