-- Good records (valid times, hour and minute matching the UTC event time, non-negative bytes,
-- reply code 100 to 599), first-received copy per record id, with the UTC event date.
WITH good AS (
  SELECT * FROM edr_logs
  WHERE edr_id IS NOT NULL AND event_time IS NOT NULL
    AND hour = hour(timezone('UTC', event_time)) AND minute = minute(timezone('UTC', event_time))
    AND coalesce(transaction_uplink_bytes >= 0, true) AND coalesce(transaction_downlink_bytes >= 0, true)
    AND http_reply_code BETWEEN 100 AND 599
)
SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM good
QUALIFY row_number() OVER (PARTITION BY edr_id ORDER BY ingest_time, source_file, event_time, hour, minute, radius_user_name, ggsn_ip, http_url, http_content_type, http_reply_code, transaction_uplink_bytes, transaction_downlink_bytes) = 1
