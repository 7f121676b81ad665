-- The main figures of the four marts in one shape.
WITH paid AS (
    SELECT payment_date, plan_type, user_id, subscription_id,
        if(refund_flag, -amount, amount) AS net
    FROM payments p JOIN subscriptions USING (subscription_id)
    WHERE p.status = 'success'
)
SELECT 'mart_mrr_daily' AS mart, payment_date AS period, plan_type AS segment,
    count(DISTINCT subscription_id) AS size, sum(net)::BIGINT AS value
FROM paid GROUP BY 2, 3
UNION ALL
SELECT 'mart_revenue_by_country', date_trunc('month', payment_date)::DATE, country,
    count(DISTINCT subscription_id), sum(net)::BIGINT
FROM paid JOIN users USING (user_id) GROUP BY 2, 3
UNION ALL
SELECT 'mart_churn_monthly', date_trunc('month', start_date)::DATE, plan_type,
    count(*), count(cancelled_at)
FROM subscriptions GROUP BY 2, 3
UNION ALL
SELECT 'mart_user_cohort', date_trunc('month', signup_date)::DATE, marketing_channel,
    count(*), count(*) FILTER (signup_date >= DATE '2025-06-20' - 30)
FROM users GROUP BY 2, 3
