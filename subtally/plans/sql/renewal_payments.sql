-- The priced renewals from the day after the source's end to the end of next month.
WITH days AS (
    SELECT DATE '2025-06-19' + range::INT AS payment_date FROM range(43)
), outcomes AS (
    SELECT subscription_id, charge_date AS payment_date, outcome
    FROM charge_results
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id, charge_date ORDER BY occurred_at DESC, event_id DESC
    ) = 1
)
SELECT subscription_id, payment_date, monthly_price::BIGINT AS amount,
    if(outcome = 'refunded', 'success', outcome) AS status,
    outcome IS NOT DISTINCT FROM 'refunded' AS refund_flag
FROM subscriptions s
JOIN days ON day(payment_date) = day(start_date) AND start_date < payment_date
JOIN plan_prices USING (plan_type)
LEFT JOIN outcomes USING (subscription_id, payment_date)
WHERE s.status = 'active' AND monthly_price IS NOT NULL
