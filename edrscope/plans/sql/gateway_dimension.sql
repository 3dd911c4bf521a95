-- One (gateway name, address) pair per condition of every rule, not de-duplicated.
WITH r AS (SELECT name, unnest(rule) AS r FROM ggsn_config),
     c AS (SELECT name, unnest(r.condition) AS c FROM r)
SELECT name AS ggsn_name, c.value AS ggsn_ip FROM c
