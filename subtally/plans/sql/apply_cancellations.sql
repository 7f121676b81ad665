-- The subscriptions after the requests that have come due.
WITH ending AS (
    SELECT subscription_id, min(cancel_date) AS ends_on
    FROM cancellations JOIN subscriptions USING (subscription_id)
    WHERE cancel_date <= DATE '2025-06-20' AND status = 'active' AND cancelled_at IS NULL
    GROUP BY ALL
)
SELECT subscription_id, user_id, plan_type, start_date,
    if(ends_on IS NULL, status, 'cancelled') AS status,
    coalesce(ends_on, cancelled_at) AS cancelled_at, created_at
FROM subscriptions LEFT JOIN ending USING (subscription_id)
