-- Every subscriber's rank within its hour by total bytes.
WITH s AS (
  SELECT hour, radius_user_name,
         (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS total_bytes
  FROM edr_logs GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY hour ORDER BY total_bytes DESC NULLS LAST))::INT AS rank FROM s
