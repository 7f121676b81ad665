-- Thirty-day churn before and after leaving out the subscriptions that are too young.
WITH observed AS (
    SELECT *, (max(created_at) OVER ())::DATE AS last_seen FROM subscriptions
), marked AS (
    SELECT date_trunc('month', start_date)::DATE AS cohort_month,
        cancelled_at <= start_date + 30 AS churned, start_date + 30 <= last_seen AS at_risk
    FROM observed
)
SELECT cohort_month,
    count(*) AS size_before, count(*) FILTER (churned) AS churned_before,
    (20000 * churned_before + size_before) // (2 * size_before) / 100 AS rate_before_pct,
    count(*) FILTER (at_risk) AS size_after, count(*) FILTER (churned AND at_risk) AS churned_after,
    (20000 * churned_after + size_after) // nullif(2 * size_after, 0) / 100 AS rate_after_pct
FROM marked
GROUP BY cohort_month
