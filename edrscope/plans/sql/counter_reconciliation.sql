WITH once AS (
  SELECT * FROM edr_logs QUALIFY row_number() OVER (PARTITION BY edr_id ORDER BY ingest_time, source_file, event_time NULLS LAST, hour NULLS LAST,
    minute NULLS LAST, radius_user_name NULLS LAST, ggsn_ip NULLS LAST, http_url NULLS LAST, http_content_type NULLS LAST, http_reply_code NULLS LAST,
    transaction_uplink_bytes NULLS LAST, transaction_downlink_bytes NULLS LAST) = 1
), l AS (
  SELECT ggsn_ip, date_trunc('hour', event_time) AS hour_start, count(*) AS records,
    sum(greatest(coalesce(transaction_uplink_bytes, 0), 0) + greatest(coalesce(transaction_downlink_bytes, 0), 0)) AS logged_bytes
  FROM once WHERE event_time IS NOT NULL AND ggsn_ip IS NOT NULL GROUP BY ALL
), c AS (
  SELECT ggsn_ip, date_trunc('hour', period_start) AS hour_start, count(*) AS readings,
    count(*) FILTER (uplink_bytes IS NULL OR downlink_bytes IS NULL) AS incomplete_readings,
    sum(greatest(coalesce(uplink_bytes, 0), 0) + greatest(coalesce(downlink_bytes, 0), 0)) AS counted_bytes
  FROM gateway_counters WHERE period_start IS NOT NULL AND ggsn_ip IS NOT NULL GROUP BY ALL
)
SELECT ggsn_ip, hour_start, coalesce(readings, 0) AS readings, coalesce(incomplete_readings, 0)::BIGINT AS incomplete_readings,
  coalesce(counted_bytes, 0)::BIGINT AS counted_bytes, coalesce(records, 0) AS records, coalesce(logged_bytes, 0)::BIGINT AS logged_bytes,
  CASE WHEN counted_bytes > 0 THEN coalesce(logged_bytes, 0)::DOUBLE * 100 / counted_bytes::DOUBLE END AS logged_pct
FROM c FULL JOIN l USING (ggsn_ip, hour_start)
