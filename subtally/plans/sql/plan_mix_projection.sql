-- The users expected in each plan, or in none, for each of the next twelve months.
WITH RECURSIVE months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(start_date)), DATE '2025-05-01', INTERVAL 1 MONTH
    ))::DATE AS month
    FROM subscriptions
), states AS (
    SELECT user_id, month,
        first(plan_type ORDER BY start_date DESC, subscription_id DESC)
            FILTER (cancelled_at IS NULL OR cancelled_at > last_day(month)) AS state
    FROM subscriptions JOIN months ON start_date <= last_day(month)
    WHERE user_id IS NOT NULL
    GROUP BY user_id, month
), pairs AS (
    SELECT state AS a, lead(state) OVER (PARTITION BY user_id ORDER BY month) AS b
    FROM states
    QUALIFY month < DATE '2025-05-01'
), chances AS (
    SELECT a, b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS chance FROM pairs GROUP BY a, b
    UNION ALL
    SELECT state, state, (min(month) = DATE '2025-05-01')::INT FROM states GROUP BY state
), projected(months_ahead, plan_type, expected_users) AS (
    SELECT 0, state, (count(*) FILTER (month = DATE '2025-05-01'))::DOUBLE
    FROM states GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, b, sum(expected_users * chance)
    FROM projected JOIN chances ON a IS NOT DISTINCT FROM plan_type
    WHERE months_ahead < 12
    GROUP BY months_ahead, b
)
SELECT * FROM projected WHERE months_ahead > 0
