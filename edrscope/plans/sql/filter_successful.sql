-- Log rows with a 2xx reply code.
SELECT * FROM edr_logs WHERE http_reply_code BETWEEN 200 AND 299
