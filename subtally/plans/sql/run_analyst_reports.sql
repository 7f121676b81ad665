-- The rows and the control total of each analyst report.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net,
        payment_date = min(payment_date) OVER (PARTITION BY subscription_id) AS is_first
    FROM payments
    WHERE status = 'success' AND subscription_id IS NOT NULL
), known AS (
    FROM paid JOIN subscriptions USING (subscription_id)
), totals(report, row_count, total) AS (
    SELECT 'revenue_by_plan', count(DISTINCT plan_type), sum(net) FROM known
    UNION ALL
    SELECT 'recent_daily_revenue', count(DISTINCT payment_date), sum(net)
    FROM known WHERE payment_date >= DATE '2025-06-13'
    UNION ALL
    SELECT 'country_revenue_report', count(DISTINCT (country, last_day(payment_date))), sum(net)
    FROM known JOIN users USING (user_id)
    UNION ALL
    SELECT 'first_vs_renewal_revenue', count(DISTINCT is_first), sum(net) FROM paid
    UNION ALL
    SELECT 'refund_rate_by_plan', count(DISTINCT plan_type), count(*) FILTER (refund_flag)
    FROM payments JOIN subscriptions USING (subscription_id)
    UNION ALL
    SELECT 'monthly_churn_report', count(DISTINCT (last_day(start_date), plan_type)),
        count(cancelled_at)
    FROM subscriptions
    UNION ALL
    SELECT 'avg_subscription_days', count(DISTINCT plan_type), count(*) FROM subscriptions
    UNION ALL
    SELECT 'channel_efficiency', count(DISTINCT (last_day(signup_date), marketing_channel)),
        count(*)
    FROM users
)
SELECT report, row_count, coalesce(total, 0)::BIGINT AS total FROM totals
