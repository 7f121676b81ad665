-- Every payment with its subscription, user and list price.
WITH standard(plan_type, monthly_price) AS (
    VALUES ('Free', 0), ('Basic', 29000), ('Pro', 79000), ('Enterprise', 149000)
), plans AS (
    FROM plan_prices UNION ALL FROM standard ANTI JOIN plan_prices USING (plan_type)
)
SELECT payment_id, p.subscription_id, if(refund_flag, -amount, amount) AS net_amount,
    s.user_id, s.plan_type,
    if(s.subscription_id IS NULL, NULL, (cancelled_at IS NOT NULL)::INT) AS is_churned,
    (coalesce(cancelled_at, DATE '2025-06-20') - start_date)::INT AS subscription_days,
    country, marketing_channel, monthly_price
FROM payments p
LEFT JOIN subscriptions s ON s.subscription_id = p.subscription_id
LEFT JOIN users u ON u.user_id = s.user_id
LEFT JOIN plans ON plans.plan_type = s.plan_type
