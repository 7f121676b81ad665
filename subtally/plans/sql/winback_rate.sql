-- Per month, the times a user was left without a subscription, and had one again within 90 days.
WITH ends AS (
    SELECT DISTINCT user_id, cancelled_at AS day
    FROM subscriptions
    WHERE cancelled_at > start_date AND cancelled_at + 90 <= DATE '2025-06-18'
), gaps AS (
    SELECT day, min(start_date) FILTER (cancelled_at IS NULL OR cancelled_at > day) - day AS away
    FROM ends JOIN subscriptions USING (user_id)
    WHERE cancelled_at IS NULL OR cancelled_at > start_date
    GROUP BY user_id, day
)
SELECT date_trunc('month', day)::DATE AS month, count(*) AS lapses,
    count(*) FILTER (away <= 90) AS "returns",
    (20000 * "returns" + lapses) // (2 * lapses) / 100 AS return_rate_pct,
    avg(away) FILTER (away <= 90) AS avg_days_away
FROM gaps
WHERE away IS NULL OR away > 0
GROUP BY month
