-- Revenue and paying subscriptions per country and month.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
)
SELECT country, date_trunc('month', payment_date)::DATE AS month,
    sum(net)::BIGINT AS revenue, count(DISTINCT subscription_id) AS active_subscriptions
FROM paid JOIN subscriptions USING (subscription_id) JOIN users USING (user_id)
GROUP BY ALL
