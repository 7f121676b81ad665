-- The share of refunds among all charge attempts of each plan.
WITH plans AS (
    SELECT plan_type, count(*) AS attempts, count(*) FILTER (refund_flag) AS refunds
    FROM payments JOIN subscriptions USING (subscription_id)
    GROUP BY ALL
)
SELECT plan_type, attempts AS total_payments, refunds AS refunded_count,
    (20000 * refunds + attempts) // (2 * attempts) / 100 AS refund_rate_pct
FROM plans
