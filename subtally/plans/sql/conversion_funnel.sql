-- How many users of each signup month and channel subscribed, paid and renewed.
WITH paid AS (
    SELECT subscription_id, count(DISTINCT payment_date) AS paid_days
    FROM payments WHERE status = 'success'
    GROUP BY ALL
), steps AS (
    SELECT date_trunc('month', signup_date)::DATE AS signup_month, marketing_channel,
        count(DISTINCT user_id) AS signed_up,
        count(DISTINCT user_id) FILTER (subscription_id IS NOT NULL) AS subscribed,
        count(DISTINCT user_id) FILTER (paid_days >= 1) AS paid,
        count(DISTINCT user_id) FILTER (paid_days >= 2) AS renewed
    FROM users LEFT JOIN subscriptions USING (user_id) LEFT JOIN paid USING (subscription_id)
    GROUP BY 1, 2
)
SELECT *, (20000 * paid + signed_up) // (2 * signed_up) / 100 AS paid_pct FROM steps
