-- Every date before the run day with its revenue, the mean of the 28 before it, and its alert.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
), days AS (
    SELECT payment_date AS date, sum(net) AS collected
    FROM paid SEMI JOIN subscriptions USING (subscription_id)
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(date), DATE '2025-06-19', INTERVAL 1 DAY))::DATE AS date
    FROM days
), figures AS (
    SELECT date, collected, coalesce(collected, 0)::BIGINT AS revenue,
        if(count(*) OVER w = 28, avg(coalesce(collected, 0)) OVER w, NULL) AS baseline
    FROM calendar LEFT JOIN days USING (date)
    WINDOW w AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT date, revenue, baseline,
    CASE WHEN collected IS NULL THEN 'empty' WHEN 2 * revenue < baseline THEN 'drop' END AS alert
FROM figures
