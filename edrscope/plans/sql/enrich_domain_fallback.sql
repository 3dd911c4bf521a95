-- Third '/'-piece when there are more than two pieces, otherwise the first.
SELECT edr_id, http_url,
       CASE WHEN len(string_split(http_url, '/')) > 2 THEN string_split(http_url, '/')[3]
            ELSE string_split(http_url, '/')[1] END AS domain
FROM edr_logs
