-- The rows and the control total of each table that the nightly run writes.
WITH paid AS (
    SELECT payment_date, plan_type, user_id, if(refund_flag, -amount, amount) AS net
    FROM payments p JOIN subscriptions USING (subscription_id)
    WHERE p.status = 'success'
), standard(plan_type, monthly_price) AS (
    VALUES ('Free', 0), ('Basic', 29000), ('Pro', 79000), ('Enterprise', 149000)
), totals(table_name, row_count, total) AS (
    SELECT 'raw_users', count(*), count(country) FROM users
    UNION ALL SELECT 'dim_users', count(*), count(country) FROM users
    UNION ALL SELECT 'raw_subscriptions', count(*), count(cancelled_at) FROM subscriptions
    UNION ALL SELECT 'raw_payments', count(*), sum(amount) FROM payments
    UNION ALL SELECT 'fact_payments', count(*), sum(if(refund_flag, -amount, amount)) FROM payments
    UNION ALL
    SELECT 'fact_subscriptions', count(*),
        sum(coalesce(cancelled_at, DATE '2025-06-20') - start_date)
    FROM subscriptions
    UNION ALL
    SELECT 'dim_plans', count(*), sum(monthly_price)
    FROM (FROM plan_prices UNION ALL FROM standard ANTI JOIN plan_prices USING (plan_type))
    UNION ALL
    SELECT 'mart_mrr_daily', count(DISTINCT (payment_date, plan_type)), sum(net) FROM paid
    UNION ALL
    SELECT 'mart_revenue_by_country', count(DISTINCT (country, last_day(payment_date))), sum(net)
    FROM paid JOIN users USING (user_id)
    UNION ALL
    SELECT 'mart_churn_monthly', count(DISTINCT (last_day(start_date), plan_type)),
        count(cancelled_at)
    FROM subscriptions
    UNION ALL
    SELECT 'mart_user_cohort', count(DISTINCT (last_day(signup_date), marketing_channel)), count(*)
    FROM users
)
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS total FROM totals
