-- Cancellations per month and plan, and those whose last charge had failed.
WITH ended AS (
    SELECT date_trunc('month', cancelled_at)::DATE AS month, plan_type, p.status AS last_status
    FROM subscriptions s
    LEFT JOIN (SELECT * FROM payments WHERE status IN ('success', 'failed')) p
        ON p.subscription_id = s.subscription_id AND payment_date <= cancelled_at
    WHERE cancelled_at <= DATE '2025-06-20'
    QUALIFY row_number() OVER (
        PARTITION BY s.subscription_id ORDER BY payment_date DESC, payment_id DESC
    ) = 1
)
SELECT month, plan_type, count(*) AS cancelled,
    count(*) FILTER (last_status = 'failed') AS after_failed_charge,
    (20000 * after_failed_charge + cancelled) // (2 * cancelled) / 100 AS involuntary_pct
FROM ended
GROUP BY month, plan_type
