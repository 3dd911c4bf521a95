-- Log rows with both a URL and a content type.
SELECT * FROM edr_logs WHERE http_url IS NOT NULL AND http_content_type IS NOT NULL
