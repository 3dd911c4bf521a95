-- 1 when the content type begins with 'application/', else 0.
SELECT edr_id, http_content_type,
       CASE WHEN starts_with(http_content_type, 'application/') THEN 1 ELSE 0 END::INT AS is_application
FROM edr_logs
