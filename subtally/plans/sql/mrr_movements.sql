-- Each month's recurring revenue from opening to closing, by the kind of each user's change.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(start_date)), DATE '2025-05-01', INTERVAL 1 MONTH
    ))::DATE AS month
    FROM subscriptions
), levels AS (
    SELECT user_id, month,
        sum(if(cancelled_at <= last_day(month), 0, greatest(monthly_price, 0))) AS mrr
    FROM subscriptions
    JOIN months ON start_date <= last_day(month)
    LEFT JOIN plan_prices USING (plan_type)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(mrr, 1, 0) OVER w AS was,
        coalesce(max(mrr) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS peak
    FROM levels
    WINDOW w AS (PARTITION BY user_id ORDER BY month)
)
SELECT month, sum(was)::BIGINT AS opening_mrr,
    sum(if(peak = 0, mrr, 0))::BIGINT AS new_mrr,
    sum(if(was = 0 AND peak > 0, mrr, 0))::BIGINT AS returned_mrr,
    sum(if(was > 0 AND mrr > was, mrr - was, 0))::BIGINT AS expansion_mrr,
    sum(if(mrr > 0 AND mrr < was, was - mrr, 0))::BIGINT AS contraction_mrr,
    sum(if(mrr = 0, was, 0))::BIGINT AS churned_mrr,
    sum(mrr)::BIGINT AS closing_mrr
FROM steps
GROUP BY month
