-- One row per user with subscriptions, latest plan and lifetime payments.
SELECT user_id, count(DISTINCT subscription_id) AS subscription_count,
    count(DISTINCT subscription_id) FILTER (cancelled_at IS NOT NULL) AS churned_count,
    first(plan_type ORDER BY start_date DESC, subscription_id DESC) AS latest_plan,
    count(*) FILTER (p.status = 'success') AS paid_count,
    count(*) FILTER (p.status = 'success' AND refund_flag) AS refunded_count,
    count(*) FILTER (p.status = 'failed') AS failed_count,
    sum(if(p.status = 'success', if(refund_flag, -amount, amount), 0))::BIGINT AS net_revenue,
    min(payment_date) FILTER (p.status = 'success') AS first_paid_date,
    max(payment_date) FILTER (p.status = 'success') AS last_paid_date
FROM users LEFT JOIN subscriptions USING (user_id) LEFT JOIN payments p USING (subscription_id)
GROUP BY user_id
