-- Corrected churn per horizon, plan and channel, with its Wilson score interval.
WITH observed AS (
    SELECT *, (max(created_at) OVER ())::DATE AS last_seen FROM subscriptions
), horizons AS (
    SELECT *, unnest([30, 60, 90, 180, 365]) AS horizon_days FROM observed
), counts AS (
    SELECT horizon_days, plan_type, marketing_channel, count(*) AS n,
        count(*) FILTER (cancelled_at <= start_date + horizon_days) AS churned
    FROM horizons LEFT JOIN users USING (user_id)
    WHERE start_date + horizon_days <= last_seen
    GROUP BY ALL
), terms AS (
    SELECT *, churned / n AS p, 1.96::DOUBLE AS z, p + z * z / (2 * n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / 4 / n / n) AS spread, 1 + z * z / n AS width
    FROM counts
)
SELECT horizon_days, plan_type, marketing_channel, n AS at_risk, churned, p AS churn_rate,
    if(churned = 0, 0, (centre - spread) / width) AS ci_low, (centre + spread) / width AS ci_high
FROM terms
