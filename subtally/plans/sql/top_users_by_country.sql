-- Each country's ten users with the most revenue, and their share of it.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
), payers AS (
    SELECT country, user_id, sum(net)::BIGINT AS revenue
    FROM paid JOIN subscriptions USING (subscription_id) JOIN users USING (user_id)
    GROUP BY ALL
)
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, user_id))::INT AS position,
    user_id, revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY country), 0) AS revenue_share
FROM payers
QUALIFY position <= 10
