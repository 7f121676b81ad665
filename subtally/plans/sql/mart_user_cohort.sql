-- Users, and recent ones, per signup month and channel.
SELECT date_trunc('month', signup_date)::DATE AS signup_month, marketing_channel,
    count(*) AS total_users,
    count(*) FILTER (signup_date >= DATE '2025-06-20' - 30) AS d30_active,
    count(*) FILTER (signup_date >= DATE '2025-06-20' - 90) AS d90_active
FROM users
GROUP BY ALL
