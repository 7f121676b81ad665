-- Cumulative revenue per signed-up user by signup month, channel and age.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
), earned AS (
    SELECT user_id, greatest(date_diff('month', signup_date, payment_date), 0) AS age_months,
        sum(net) AS net
    FROM paid JOIN subscriptions USING (subscription_id) JOIN users USING (user_id)
    WHERE payment_date <= DATE '2025-05-31'
    GROUP BY ALL
), ages AS (
    SELECT user_id, date_trunc('month', signup_date)::DATE AS signup_month, marketing_channel,
        unnest(generate_series(0, date_diff('month', signup_date, DATE '2025-05-31'))) AS age_months
    FROM users
), cohorts AS (
    SELECT signup_month, marketing_channel, age_months::INT AS age_months, count(*) AS cohort_users,
        coalesce(sum(net), 0)::BIGINT AS revenue
    FROM ages LEFT JOIN earned USING (user_id, age_months)
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER w)::BIGINT AS cumulative_revenue,
    cumulative_revenue / cohort_users AS ltv_per_user
FROM cohorts
WINDOW w AS (PARTITION BY signup_month, marketing_channel ORDER BY age_months)
