-- Subscriptions, their payments and their list price per plan and country of the owner.
WITH owned AS (
    SELECT s.*, country,
        (SELECT count(*) FROM payments p WHERE p.subscription_id = s.subscription_id) AS charges,
        (
            SELECT sum(if(refund_flag, -amount, amount)) FROM payments p
            WHERE p.subscription_id = s.subscription_id AND p.status = 'success'
        ) AS net
    FROM subscriptions s LEFT JOIN users USING (user_id)
), standard(plan_type, monthly_price) AS (
    VALUES ('Free', 0), ('Basic', 29000), ('Pro', 79000), ('Enterprise', 149000)
), plans AS (
    FROM plan_prices UNION ALL FROM standard ANTI JOIN plan_prices USING (plan_type)
)
SELECT plan_type, country, count(*) AS total_subs, count(cancelled_at) AS churned,
    sum(coalesce(cancelled_at, DATE '2025-06-20') - start_date)::BIGINT AS subscription_days,
    sum(charges)::BIGINT AS payment_count, coalesce(sum(net), 0)::BIGINT AS revenue, monthly_price
FROM owned LEFT JOIN plans USING (plan_type)
GROUP BY ALL
