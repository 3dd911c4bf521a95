-- Each row's content category by exact lookup of application types in the dictionary.
WITH d AS (SELECT DISTINCT http_content_type, content_category FROM content_dictionary)
SELECT e.edr_id, e.http_content_type,
       CASE WHEN e.http_content_type IS NULL THEN ''
            WHEN starts_with(e.http_content_type, 'application/') THEN coalesce(d.content_category, '')
            ELSE split_part(e.http_content_type, '/', 1) END AS content_category
FROM edr_logs e LEFT JOIN d ON e.http_content_type = d.http_content_type
