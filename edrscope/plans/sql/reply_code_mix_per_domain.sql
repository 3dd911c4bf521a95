-- Per domain, records by reply-code class and the rounded success percentage.
WITH d AS (
  SELECT coalesce(split_part(http_url, '/', 3), '') AS domain_name, count(*) AS records,
         count(*) FILTER (WHERE http_reply_code BETWEEN 200 AND 299) AS success,
         count(*) FILTER (WHERE http_reply_code BETWEEN 300 AND 399) AS redirect,
         count(*) FILTER (WHERE http_reply_code BETWEEN 400 AND 499) AS client_error,
         count(*) FILTER (WHERE http_reply_code BETWEEN 500 AND 599) AS server_error
  FROM edr_logs WHERE coalesce(split_part(http_url, '/', 3), '') <> '' GROUP BY ALL
), p AS (SELECT *, success::DOUBLE / records * 100 AS _p FROM d)
SELECT domain_name, records::BIGINT AS records, success::BIGINT AS success, redirect::BIGINT AS redirect,
       client_error::BIGINT AS client_error, server_error::BIGINT AS server_error,
       (records - success - redirect - client_error - server_error)::BIGINT AS other,
       (CASE WHEN abs(_p::VARCHAR::DECIMAL(38,20) * 100) % 2 = 0.5 THEN trunc(_p::VARCHAR::DECIMAL(38,20), 2) ELSE round(_p::VARCHAR::DECIMAL(38,20), 2) END)::DECIMAL(9,2)::DOUBLE AS success_pct
FROM p
