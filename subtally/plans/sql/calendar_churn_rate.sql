-- The share of each month's opening subscriptions that were cancelled during it.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(start_date)), DATE '2025-05-01', INTERVAL 1 MONTH
    ))::DATE AS month
    FROM subscriptions
), counts AS (
    SELECT month, plan_type, count(*) AS opening,
        count(*) FILTER (cancelled_at <= last_day(month)) AS cancelled
    FROM subscriptions JOIN months ON start_date < month
    WHERE cancelled_at IS NULL OR cancelled_at >= month
    GROUP BY ALL
)
SELECT *, (20000 * cancelled + opening) // (2 * opening) / 100 AS churn_rate_pct FROM counts
