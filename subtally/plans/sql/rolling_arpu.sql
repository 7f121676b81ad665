-- Revenue per distinct paying user over the trailing 30 days.
WITH paid AS (
    SELECT user_id, payment_date, sum(if(refund_flag, -amount, amount)) AS net
    FROM payments p JOIN subscriptions USING (subscription_id)
    WHERE p.status = 'success' AND user_id IS NOT NULL
    GROUP BY ALL
), periods AS (
    SELECT user_id, net, payment_date + unnest(range(30))::INT AS date FROM paid
)
SELECT date, sum(net)::BIGINT AS revenue_30d, count(DISTINCT user_id) AS paying_users,
    revenue_30d / paying_users AS arpu
FROM periods
WHERE date <= DATE '2025-06-20'
GROUP BY date
