-- The Kaplan-Meier estimate per plan.
WITH observed AS (
    SELECT *, (max(created_at) OVER ())::DATE AS last_seen FROM subscriptions
), lives AS (
    SELECT plan_type, cancelled_at <= last_seen AS is_event,
        (if(is_event, cancelled_at, last_seen) - start_date)::INT AS duration_days,
        count(*) OVER (PARTITION BY plan_type ORDER BY duration_days DESC) AS at_risk
    FROM observed
), steps AS (
    SELECT plan_type, duration_days, at_risk, count(*) AS events
    FROM lives WHERE is_event AND duration_days >= 0
    GROUP BY ALL
)
SELECT *,
    product(1 - events / at_risk) OVER (PARTITION BY plan_type ORDER BY duration_days) AS survival
FROM steps
