-- The violations of each rule, and the smallest offending id.
WITH s AS (
    SELECT *, subscription_id AS id, coalesce(status, '') AS state FROM subscriptions
), p AS (
    SELECT payment_id AS id, subscription_id, payment_date, refund_flag, start_date, cancelled_at,
        coalesce(payments.status, '') AS state
    FROM payments LEFT JOIN subscriptions USING (subscription_id)
)
SELECT 'user_missing' AS rule, count(*) AS violations, min(id) AS first_id
FROM s WHERE user_id IS NULL
UNION ALL SELECT 'user_unknown', count(*), min(id)
FROM s ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL
UNION ALL SELECT 'plan_invalid', count(*), min(id)
FROM s WHERE plan_type NOT IN ('Free', 'Basic', 'Pro', 'Enterprise')
UNION ALL SELECT 'subscription_status_invalid', count(*), min(id)
FROM s WHERE state NOT IN ('active', 'cancelled')
UNION ALL SELECT 'cancel_state_mismatch', count(*), min(id)
FROM s WHERE (state = 'cancelled') <> (cancelled_at IS NOT NULL)
UNION ALL SELECT 'cancelled_before_start', count(*), min(id)
FROM s WHERE cancelled_at < start_date
UNION ALL SELECT 'subscription_missing', count(*), min(id)
FROM p WHERE subscription_id IS NULL
UNION ALL SELECT 'subscription_unknown', count(*), min(id)
FROM p WHERE subscription_id IS NOT NULL AND start_date IS NULL
UNION ALL SELECT 'payment_status_invalid', count(*), min(id)
FROM p WHERE state NOT IN ('success', 'failed')
UNION ALL SELECT 'refund_without_success', count(*), min(id)
FROM p WHERE refund_flag AND state <> 'success'
UNION ALL SELECT 'paid_before_start', count(*), min(id)
FROM p WHERE payment_date < start_date
UNION ALL SELECT 'paid_after_cancel', count(*), min(id)
FROM p WHERE payment_date > cancelled_at
