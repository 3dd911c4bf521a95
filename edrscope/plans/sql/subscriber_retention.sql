-- Subscribers active again by first day and days since.
WITH a AS (
  SELECT DISTINCT radius_user_name, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM edr_logs
  WHERE event_time IS NOT NULL AND radius_user_name IS NOT NULL
), c AS (SELECT radius_user_name, min(day) AS cohort_date FROM a GROUP BY ALL),
z AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_date, (day - cohort_date)::INT AS day_offset, count(*), any_value(cohort_size),
  count(*) / any_value(cohort_size) * 100
FROM a JOIN c USING (radius_user_name) JOIN z USING (cohort_date) GROUP BY cohort_date, day_offset
