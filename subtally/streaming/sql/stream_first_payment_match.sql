-- Each subscription with its first paid payment in its first seven days.
SELECT s.subscription_id, plan_type, start_date, payment_id, amount,
    (payment_date - start_date)::INT AS days_to_pay
FROM subscriptions s
LEFT JOIN (SELECT * FROM payments WHERE status = 'success') p
    ON p.subscription_id = s.subscription_id AND payment_date BETWEEN start_date AND start_date + 7
QUALIFY row_number() OVER (PARTITION BY s.subscription_id ORDER BY payment_date, payment_id) = 1
