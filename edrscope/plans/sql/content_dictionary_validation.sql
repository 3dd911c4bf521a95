-- Problems found in the content dictionary, per issue and key.
WITH k AS (
  SELECT http_content_type, count(*) AS n, count(DISTINCT content_category) AS cats,
         bool_or(content_category NOT IN ('javascript', 'json', 'xml', 'woff font', 'protobuffer',
                                          'binary stream', 'zip', 'encoded url')) AS unknown
  FROM content_dictionary GROUP BY http_content_type
)
SELECT 'repeated' AS issue, http_content_type, n::BIGINT AS occurrences FROM k WHERE n > 1
UNION ALL SELECT 'conflict', http_content_type, n FROM k WHERE cats > 1
UNION ALL SELECT 'padded', http_content_type, n FROM k WHERE http_content_type <> trim(http_content_type, E' \t\n\r')
UNION ALL SELECT 'not_application', http_content_type, n FROM k WHERE NOT coalesce(starts_with(http_content_type, 'application/'), false)
UNION ALL SELECT 'unknown_category', http_content_type, n FROM k WHERE unknown
