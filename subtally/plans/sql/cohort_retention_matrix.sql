-- The share of each start month that is still subscribed after every 30 days.
WITH observed AS (
    SELECT *, (max(created_at) OVER ())::DATE AS last_seen FROM subscriptions
), ages AS (
    SELECT *, unnest(generate_series(30, last_seen - start_date, 30))::INT AS age_days FROM observed
), counts AS (
    SELECT date_trunc('month', start_date)::DATE AS cohort_month, age_days, count(*) AS at_risk,
        count(*) FILTER (cancelled_at IS NULL OR cancelled_at > start_date + age_days) AS retained
    FROM ages GROUP BY ALL
)
SELECT *, (20000 * retained + at_risk) // (2 * at_risk) / 100 AS retention_pct FROM counts
