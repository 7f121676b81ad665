-- Every subscription with its churn flag and its length.
SELECT *, (cancelled_at IS NOT NULL)::INT AS is_churned,
    (coalesce(cancelled_at, DATE '2025-06-20') - start_date)::INT AS subscription_days
FROM subscriptions
