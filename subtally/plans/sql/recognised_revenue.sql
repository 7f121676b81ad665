-- Collected, earned and deferred revenue per month and plan.
WITH days AS (
    SELECT date_trunc('month', payment_date)::DATE AS month, plan_type,
        sum(if(refund_flag, -amount, amount)) AS net,
        net * (last_day(payment_date) - payment_date + 1)
            // ((payment_date + INTERVAL 1 MONTH)::DATE - payment_date) AS earned
    FROM payments p JOIN subscriptions USING (subscription_id)
    WHERE p.status = 'success'
    GROUP BY payment_date, plan_type
), entries AS (
    SELECT month, plan_type, net, earned, net - earned AS put_off FROM days
    UNION ALL
    SELECT (month + INTERVAL 1 MONTH)::DATE, plan_type, 0, net - earned, 0 FROM days
)
SELECT month, plan_type, sum(net)::BIGINT AS collected, sum(earned)::BIGINT AS recognised,
    sum(put_off)::BIGINT AS deferred
FROM entries
WHERE month <= DATE '2025-05-01'
GROUP BY ALL
