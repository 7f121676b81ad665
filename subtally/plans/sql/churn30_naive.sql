-- Thirty-day churn per start month over all subscriptions.
WITH cohorts AS (
    SELECT date_trunc('month', start_date)::DATE AS cohort_month, count(*) AS cohort_size,
        count(*) FILTER (cancelled_at <= start_date + 30) AS churned_30d
    FROM subscriptions GROUP BY ALL
)
SELECT *, (20000 * churned_30d + cohort_size) // (2 * cohort_size) / 100 AS churn_rate_pct
FROM cohorts
