-- Users per signup month and channel, with the share who signed up in the last 30 days.
WITH cohorts AS (
    SELECT date_trunc('month', signup_date)::DATE AS signup_month, marketing_channel,
        count(*) AS total_users,
        count(*) FILTER (signup_date >= DATE '2025-06-20' - 30) AS d30_active
    FROM users GROUP BY ALL
)
SELECT *, (2000 * d30_active + total_users) // (2 * total_users) / 10 AS d30_retention_pct
FROM cohorts
ORDER BY signup_month DESC, total_users DESC
