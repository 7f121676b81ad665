-- Per month, the recurring revenue of the users who had any twelve months earlier.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(start_date)), DATE '2025-05-01', INTERVAL 1 MONTH
    ))::DATE AS month
    FROM subscriptions
), levels AS (
    SELECT user_id, month, sum(monthly_price) AS mrr
    FROM subscriptions
    JOIN months ON start_date <= last_day(month)
    JOIN plan_prices USING (plan_type)
    WHERE user_id IS NOT NULL AND monthly_price > 0
        AND (cancelled_at IS NULL OR cancelled_at > last_day(month))
    GROUP BY ALL
), sums AS (
    SELECT (old.month + INTERVAL 12 MONTH)::DATE AS month, count(*) AS users_then,
        sum(old.mrr)::BIGINT AS mrr_then, sum(coalesce(new.mrr, 0))::BIGINT AS mrr_now,
        sum(least(old.mrr, coalesce(new.mrr, 0)))::BIGINT AS mrr_kept
    FROM levels old
    LEFT JOIN levels new ON new.user_id = old.user_id AND new.month = old.month + INTERVAL 12 MONTH
    WHERE old.month <= DATE '2024-05-01'
    GROUP BY old.month
)
SELECT *, (20000 * mrr_now + mrr_then) // (2 * mrr_then) / 100 AS net_retention_pct,
    (20000 * mrr_kept + mrr_then) // (2 * mrr_then) / 100 AS gross_retention_pct
FROM sums
