-- The renewals up to the source's end for which no charge was attempted on the day.
WITH anniversaries AS (
    SELECT *, unnest(generate_series(1, date_diff('month', start_date, DATE '2025-06-18'))) AS nth
    FROM subscriptions
), due AS (
    SELECT subscription_id, plan_type, (start_date + to_months(nth::INT))::DATE AS payment_date
    FROM anniversaries
    WHERE day(payment_date) = day(start_date) AND payment_date <= DATE '2025-06-18'
        AND (cancelled_at IS NULL OR payment_date < cancelled_at)
)
SELECT subscription_id, payment_date AS due_date, plan_type, monthly_price
FROM due
ANTI JOIN payments USING (subscription_id, payment_date)
LEFT JOIN plan_prices USING (plan_type)
