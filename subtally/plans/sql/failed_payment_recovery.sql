-- How many failed charges a success followed within 14 days, per month and plan.
WITH failures AS (
    SELECT subscription_id, payment_date, amount,
        min(if(status = 'success', payment_date, NULL)) OVER (
            PARTITION BY subscription_id ORDER BY payment_date DESC, payment_id DESC
        ) - payment_date AS wait
    FROM payments
    QUALIFY status = 'failed'
)
SELECT date_trunc('month', payment_date)::DATE AS month, plan_type, count(*) AS failures,
    count(*) FILTER (wait <= 14) AS recovered,
    sum(if(wait <= 14, 0, amount))::BIGINT AS unrecovered_amount,
    avg(wait) FILTER (wait <= 14) AS avg_days_to_recover
FROM failures JOIN subscriptions USING (subscription_id)
GROUP BY 1, 2
