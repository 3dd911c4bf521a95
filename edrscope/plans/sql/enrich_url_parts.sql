-- Each row's URL split at every '/', empty pieces kept.
SELECT edr_id, http_url, string_split(http_url, '/') AS url_parts FROM edr_logs
