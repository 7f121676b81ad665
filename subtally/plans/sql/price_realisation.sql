-- Paid amounts per month and plan against the list price that held on each day.
WITH priced AS (
    SELECT date_trunc('month', payment_date)::DATE AS month, plan_type, amount, (
        SELECT monthly_price FROM plan_price_history h
        WHERE h.plan_type = s.plan_type AND valid_from <= payment_date
            AND (valid_to IS NULL OR valid_to > payment_date)
        ORDER BY valid_from DESC, price_id DESC
        LIMIT 1
    ) AS price
    FROM payments p JOIN subscriptions s USING (subscription_id)
    WHERE p.status = 'success'
)
SELECT month, plan_type, count(*) AS payment_count, count(*) - count(price) AS unpriced_count,
    sum(coalesce(price, 0))::BIGINT AS list_amount,
    sum(if(price IS NULL, 0, amount))::BIGINT AS charged_amount,
    sum(greatest(price - amount, 0))::BIGINT AS discount_amount,
    sum(greatest(amount - price, 0))::BIGINT AS overcharge_amount,
    100 * charged_amount / nullif(list_amount, 0) AS realisation_pct
FROM priced
GROUP BY month, plan_type
