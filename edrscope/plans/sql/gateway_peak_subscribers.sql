-- The most subscribers connected to each gateway at one instant of each UTC day, every instant tried.
WITH p AS (
  SELECT DISTINCT name AS ggsn_name, c.value AS ggsn_ip
  FROM (SELECT name, unnest(r.condition) AS c FROM (SELECT name, unnest(rule) AS r FROM ggsn_config)) WHERE name IS NOT NULL
), seen AS (
  SELECT DISTINCT ggsn_name, radius_user_name AS who, event_time AT TIME ZONE 'UTC' AS t
  FROM (SELECT * FROM edr_logs QUALIFY row_number() OVER (PARTITION BY edr_id ORDER BY ingest_time, source_file, event_time, hour, minute, radius_user_name, ggsn_ip, http_url, http_content_type, http_reply_code, transaction_uplink_bytes, transaction_downlink_bytes) = 1) JOIN p USING (ggsn_ip)
  WHERE event_time IS NOT NULL AND radius_user_name IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY ggsn_name, who ORDER BY t) AS n
  FROM (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY ggsn_name, who ORDER BY t) > INTERVAL 30 MINUTE, true) AS new FROM seen)
), stays AS (
  SELECT ggsn_name, who, min(t) AS came, max(t) AS went FROM numbered GROUP BY ggsn_name, who, n
), instants AS (
  SELECT ggsn_name, came AS t FROM stays
  UNION SELECT ggsn_name, unnest(generate_series(date_trunc('day', came) + INTERVAL 1 DAY, went, INTERVAL 1 DAY)) FROM stays
), counted AS (
  SELECT i.ggsn_name, i.t, count(DISTINCT who) AS n
  FROM instants i JOIN stays s ON s.ggsn_name = i.ggsn_name AND i.t BETWEEN s.came AND s.went GROUP BY ALL
)
SELECT ggsn_name, t::DATE, n, t AT TIME ZONE 'UTC'
FROM counted QUALIFY row_number() OVER (PARTITION BY ggsn_name, t::DATE ORDER BY n DESC, t) = 1
