-- Revenue, paying subscriptions and the mean payment per day and plan.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
)
SELECT payment_date AS date, plan_type, count(DISTINCT subscription_id) AS paying_subscriptions,
    sum(net)::BIGINT AS daily_revenue, avg(net) AS arpu
FROM paid JOIN subscriptions USING (subscription_id)
GROUP BY ALL
