-- Revenue per country and month, ranked by month and then by revenue.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
), months AS (
    SELECT country, date_trunc('month', payment_date)::DATE AS month,
        sum(net)::BIGINT AS revenue, count(DISTINCT subscription_id) AS active_subscriptions
    FROM paid JOIN subscriptions USING (subscription_id) JOIN users USING (user_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER (ORDER BY month DESC, revenue DESC))::INT AS position
FROM months
ORDER BY position
