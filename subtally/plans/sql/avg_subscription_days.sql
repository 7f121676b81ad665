-- The mean length of a subscription per plan, with halves rounded away from zero.
WITH plans AS (
    SELECT plan_type, count(*) AS n,
        sum(coalesce(cancelled_at, DATE '2025-06-20') - start_date) AS days
    FROM subscriptions GROUP BY ALL
)
SELECT plan_type, sign(days) * ((20 * abs(days) + n) // (2 * n)) / 10 AS avg_days, n AS total_subs
FROM plans
