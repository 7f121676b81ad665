-- The charges on which the payments and the provider's last word differ.
WITH reported AS (
    SELECT * FROM charge_results
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY occurred_at DESC, event_id DESC) = 1
), compared AS (
    SELECT payment_id, coalesce(payment_date, charge_date) AS payment_date,
        CASE
            WHEN event_id IS NULL THEN if(
                payment_date >= (SELECT min(occurred_at)::DATE FROM charge_results),
                'not_reported', NULL
            )
            WHEN coalesce(outcome, '') NOT IN ('success', 'failed', 'refunded')
                THEN 'unrecognised_outcome'
            WHEN p.amount IS NULL THEN 'not_booked'
            WHEN p.amount <> r.amount THEN 'amount_differs'
            WHEN status IS DISTINCT FROM if(outcome = 'failed', 'failed', 'success')
                OR coalesce(refund_flag, false) <> (outcome = 'refunded') THEN 'outcome_differs'
        END AS finding,
        p.amount * if(status = 'success', if(refund_flag, -1, 1), 0) AS booked_revenue,
        r.amount * CASE outcome WHEN 'success' THEN 1 WHEN 'failed' THEN 0 WHEN 'refunded' THEN -1 END
            AS reported_revenue
    FROM payments p FULL JOIN reported r USING (payment_id)
)
SELECT * FROM compared WHERE finding IS NOT NULL AND payment_date <= DATE '2025-06-18'
