-- Monthly revenue of the payment fact and of both marts, and what missing references lose.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
), marked AS (
    SELECT date_trunc('month', payment_date)::DATE AS month, net,
        start_date IS NOT NULL AS has_subscription, signup_date IS NOT NULL AS has_user
    FROM paid LEFT JOIN subscriptions USING (subscription_id) LEFT JOIN users USING (user_id)
)
SELECT month, sum(net)::BIGINT AS fact_revenue,
    sum(if(has_subscription, net, 0))::BIGINT AS daily_mart_revenue,
    sum(if(has_user, net, 0))::BIGINT AS country_mart_revenue,
    sum(if(has_subscription, 0, net))::BIGINT AS lost_no_subscription,
    sum(if(has_subscription AND NOT has_user, net, 0))::BIGINT AS lost_no_user
FROM marked
GROUP BY month
