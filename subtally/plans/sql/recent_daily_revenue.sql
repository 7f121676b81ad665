-- Revenue and paying subscriptions for each date from a week before the run day on.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
)
SELECT payment_date AS date, sum(net)::BIGINT AS total_revenue,
    count(DISTINCT subscription_id) AS total_subs
FROM paid SEMI JOIN subscriptions USING (subscription_id)
WHERE payment_date >= DATE '2025-06-20' - 7
GROUP BY ALL
ORDER BY date DESC
