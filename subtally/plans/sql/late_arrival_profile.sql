-- The share of each table's rows that were inserted within each delay after their own date.
WITH delays(table_name, delay) AS (
    SELECT 'users', created_at::DATE - signup_date FROM users
    UNION ALL SELECT 'subscriptions', created_at::DATE - start_date FROM subscriptions
    UNION ALL SELECT 'payments', created_at::DATE - payment_date FROM payments
    UNION ALL SELECT unnest(['users', 'subscriptions', 'payments']), NULL
), steps AS (
    SELECT *, unnest([0, 1, 3, 7, 14, 30, 60, 120]) AS within_days FROM delays
)
SELECT table_name, within_days, count(delay) AS timed_rows,
    count(*) FILTER (delay <= within_days) AS arrived,
    (20000 * arrived + timed_rows) // nullif(2 * timed_rows, 0) / 100 AS arrived_pct
FROM steps
GROUP BY table_name, within_days
