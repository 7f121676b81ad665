-- The provider's distinct messages in stored form.
SELECT DISTINCT event_id, payment_id, subscription_id, amount, charge_date AS payment_date,
    if(outcome = 'refunded', 'success', outcome) AS status,
    outcome IS NOT DISTINCT FROM 'refunded' AS refund_flag
FROM charge_results
