-- Each row's domain: the third piece of the URL split at '/'.
SELECT edr_id, http_url, coalesce(split_part(http_url, '/', 3), '') AS domain_name FROM edr_logs
