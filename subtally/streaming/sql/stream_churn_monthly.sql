-- The monthly churn mart once all cancellation requests have arrived.
WITH marked AS (
    SELECT *, status = 'active' AND cancelled_at IS NULL AND subscription_id IN (
        SELECT subscription_id FROM cancellations WHERE cancel_date <= DATE '2025-06-20'
    ) AS ends_now
    FROM subscriptions
), cohorts AS (
    SELECT date_trunc('month', start_date)::DATE AS month, plan_type, count(*) AS started,
        count(*) FILTER (ends_now) AS newly_cancelled,
        count(*) FILTER (ends_now OR cancelled_at IS NOT NULL) AS ended
    FROM marked GROUP BY ALL
)
SELECT month, plan_type, started AS new_subscriptions, newly_cancelled,
    ended AS churned_subscriptions,
    (20000 * ended + started) // (2 * started) / 100 AS churn_rate_pct
FROM cohorts
