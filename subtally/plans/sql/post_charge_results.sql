-- The payments after the provider's latest outcomes were merged in.
WITH winners AS (
    SELECT *, if(outcome = 'failed', 'failed', 'success') AS status,
        outcome = 'refunded' AS refund_flag
    FROM charge_results
    WHERE outcome IN ('success', 'failed', 'refunded')
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY occurred_at DESC, event_id DESC) = 1
)
SELECT payment_id, p.subscription_id, p.amount, payment_date,
    coalesce(w.status, p.status) AS status, coalesce(w.refund_flag, p.refund_flag) AS refund_flag,
    created_at,
    if(w.status IS NULL OR (w.status = p.status AND w.refund_flag = p.refund_flag),
        'unchanged', 'updated') AS action
FROM payments p LEFT JOIN winners w USING (payment_id)
UNION ALL
SELECT payment_id, subscription_id, amount, charge_date, status, refund_flag, occurred_at,
    'inserted'
FROM winners ANTI JOIN payments USING (payment_id)
