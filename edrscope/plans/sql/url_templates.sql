WITH r AS (
  SELECT regexp_extract(http_url, '^[^?#]*') AS url, transaction_uplink_bytes AS up, transaction_downlink_bytes AS down
  FROM edr_logs WHERE http_reply_code BETWEEN 200 AND 299 AND http_url IS NOT NULL
), d AS (
  SELECT row_number() OVER () AS id, url, up, down, split_part(url, '/', 3) AS domain_name, string_split(url, '/')[4:] AS segments
  FROM r WHERE split_part(url, '/', 3) <> ''
), s AS (
  SELECT id, domain_name, generate_subscripts(segments, 1) AS place, unnest(segments) AS text FROM d
), n AS (SELECT domain_name, count(*) AS total FROM d GROUP BY ALL
), k AS (
  SELECT domain_name, place, text, count(*) AS hits FROM s GROUP BY ALL
), t AS (
  SELECT id, string_agg('/' || CASE WHEN text = '' OR (hits >= 10 AND hits * 100 >= total) THEN text ELSE '*' END, '' ORDER BY place) AS template
  FROM s JOIN k USING (domain_name, place, text) JOIN n USING (domain_name) GROUP BY id
)
SELECT domain_name, coalesce(template, '') AS template, count(*) AS hits, count(DISTINCT url) AS urls, (sum(up) + sum(down))::BIGINT AS total_bytes
FROM d LEFT JOIN t USING (id) GROUP BY ALL
