-- Per hour, subscribers whose total-bytes rank is at most 10.
WITH s AS (
  SELECT hour, radius_user_name,
         (sum(transaction_uplink_bytes) + sum(transaction_downlink_bytes))::BIGINT AS total_bytes
  FROM edr_logs GROUP BY ALL
), r AS (
  SELECT *, (rank() OVER (PARTITION BY hour ORDER BY total_bytes DESC NULLS LAST))::INT AS rank FROM s
)
SELECT * FROM r WHERE rank <= 10
