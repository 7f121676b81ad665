-- The same amount collected more than once from a subscription on one day.
SELECT subscription_id, payment_date, amount, count(*) AS charges,
    min(payment_id) AS first_payment_id, (sum(amount) - amount)::BIGINT AS excess_amount
FROM payments
WHERE status = 'success' AND amount > 0 AND subscription_id IS NOT NULL AND refund_flag IS NOT TRUE
GROUP BY subscription_id, payment_date, amount
HAVING count(*) > 1
