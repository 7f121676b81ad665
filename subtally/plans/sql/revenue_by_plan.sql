-- All-time revenue per plan, and the plain mean of its daily mean payments.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
), days AS (
    SELECT plan_type, payment_date, sum(net) AS revenue, avg(net) AS mean
    FROM paid JOIN subscriptions USING (subscription_id)
    GROUP BY ALL
)
SELECT plan_type, sum(revenue)::BIGINT AS total_revenue, avg(mean) AS avg_arpu
FROM days
GROUP BY ALL
ORDER BY total_revenue DESC
