-- Corrected thirty-day churn under three choices for the end of observation.
WITH ends(end_rule, observed_until) AS (
    SELECT 'max_created_at', max(created_at)::DATE FROM subscriptions
    UNION ALL SELECT 'max_start_date', max(start_date) FROM subscriptions
    UNION ALL SELECT 'run_day', DATE '2025-06-20'
), cohorts AS (
    SELECT end_rule, date_trunc('month', start_date)::DATE AS cohort_month, observed_until,
        count(*) AS at_risk, count(*) FILTER (cancelled_at <= start_date + 30) AS churned_30d
    FROM subscriptions JOIN ends ON start_date + 30 <= observed_until
    GROUP BY ALL
)
SELECT *, (20000 * churned_30d + at_risk) // (2 * at_risk) / 100 AS churn_rate_pct FROM cohorts
