-- Revenue and paying subscriptions for every subset of month, plan, country and channel.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
), described AS (
    SELECT date_trunc('month', payment_date)::DATE AS month, plan_type, country, marketing_channel,
        subscription_id, net
    FROM paid JOIN subscriptions USING (subscription_id) JOIN users USING (user_id)
)
SELECT grouping(month, plan_type, country, marketing_channel)::INT AS level,
    month, plan_type, country, marketing_channel, sum(net)::BIGINT AS revenue,
    count(*) AS payment_count, count(DISTINCT subscription_id) AS paying_subscriptions
FROM described
GROUP BY CUBE (month, plan_type, country, marketing_channel)
HAVING count(*) > 0
