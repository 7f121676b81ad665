-- Thirty-day churn per start month over the subscriptions that were observed for 30 days.
WITH observed AS (
    SELECT *, (max(created_at) OVER ())::DATE AS last_seen FROM subscriptions
), cohorts AS (
    SELECT date_trunc('month', start_date)::DATE AS cohort_month, count(*) AS at_risk,
        count(*) FILTER (cancelled_at <= start_date + 30) AS churned_30d
    FROM observed WHERE start_date + 30 <= last_seen
    GROUP BY ALL
)
SELECT *, (20000 * churned_30d + at_risk) // (2 * at_risk) / 100 AS churn_rate_pct FROM cohorts
