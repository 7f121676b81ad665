-- New and since cancelled subscriptions per start month and plan.
WITH cohorts AS (
    SELECT date_trunc('month', start_date)::DATE AS month, plan_type,
        count(*) AS started, count(cancelled_at) AS ended
    FROM subscriptions GROUP BY ALL
)
SELECT month, plan_type, started AS new_subscriptions, ended AS churned_subscriptions,
    (20000 * ended + started) // (2 * started) / 100 AS churn_rate_pct
FROM cohorts
