-- One row per payment from its latest message with a known outcome.
SELECT payment_id, event_id, subscription_id, amount, charge_date AS payment_date,
    if(outcome = 'failed', 'failed', 'success') AS status, outcome = 'refunded' AS refund_flag,
    if(outcome = 'refunded', -amount, amount) AS net_amount
FROM charge_results
WHERE outcome IN ('success', 'failed', 'refunded')
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY occurred_at DESC, event_id DESC) = 1
