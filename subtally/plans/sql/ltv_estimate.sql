-- The expected lifetime and value of a subscription per plan and channel.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
), earned AS (
    SELECT subscription_id, sum(net) AS net
    FROM paid WHERE payment_date <= DATE '2025-06-20'
    GROUP BY ALL
), lives AS (
    SELECT *, cancelled_at <= DATE '2025-06-20' AS has_ended,
        greatest(if(has_ended, cancelled_at, DATE '2025-06-20') - start_date, 0) AS days
    FROM subscriptions WHERE start_date <= DATE '2025-06-20'
)
SELECT plan_type, marketing_channel, count(*) AS total_subs, count(*) FILTER (has_ended) AS churned,
    sum(days)::BIGINT AS exposure_days, coalesce(sum(net), 0)::BIGINT AS revenue,
    exposure_days / nullif(churned, 0) AS expected_days, revenue / nullif(churned, 0) AS ltv
FROM lives LEFT JOIN users USING (user_id) LEFT JOIN earned USING (subscription_id)
GROUP BY plan_type, marketing_channel
