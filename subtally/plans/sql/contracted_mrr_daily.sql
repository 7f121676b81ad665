-- Running subscriptions and their recurring revenue at list price, per day and plan.
WITH running AS (
    SELECT plan_type, start_date + unnest(
        range(least(cancelled_at, DATE '2025-06-20' + 1) - start_date)
    )::INT AS date
    FROM subscriptions
)
SELECT date, plan_type, count(*) AS running_subscriptions, sum(monthly_price)::BIGINT AS mrr
FROM running LEFT JOIN plan_prices USING (plan_type)
GROUP BY ALL
