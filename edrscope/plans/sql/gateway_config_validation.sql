-- Problems found in the gateway rules, per issue, gateway and address.
WITH r AS (SELECT name, unnest(rule) AS r FROM ggsn_config),
     c AS (SELECT name, unnest(r.condition) AS c FROM r),
     p AS (SELECT name AS ggsn_name, c.value AS ggsn_ip FROM c),
     pc AS (SELECT ggsn_name, ggsn_ip, count(*) AS n FROM p WHERE ggsn_ip IS NOT NULL GROUP BY ALL),
     shared AS (SELECT ggsn_ip FROM pc WHERE ggsn_ip <> '' GROUP BY ggsn_ip HAVING count(DISTINCT ggsn_name) > 1)
SELECT 'no_rules' AS issue, name AS ggsn_name, NULL::VARCHAR AS ggsn_ip, count(*)::BIGINT AS occurrences
FROM ggsn_config WHERE rule IS NULL OR len(rule) = 0 GROUP BY name
UNION ALL
SELECT 'missing_address', ggsn_name, NULL, count(*) FROM p WHERE ggsn_ip IS NULL OR ggsn_ip = '' GROUP BY ggsn_name
UNION ALL
SELECT 'padded_address', ggsn_name, ggsn_ip, count(*) FROM p
WHERE ggsn_ip <> trim(ggsn_ip, E' \t\n\r') GROUP BY ALL
UNION ALL
SELECT 'repeated_pair', ggsn_name, ggsn_ip, n FROM pc WHERE n > 1
UNION ALL
SELECT 'shared_address', pc.ggsn_name, pc.ggsn_ip, pc.n FROM pc JOIN shared USING (ggsn_ip)
UNION ALL
SELECT 'repeated_name', name, NULL, count(*) FROM ggsn_config GROUP BY name HAVING count(*) > 1
