-- Monthly revenue by the country that the user's latest extract showed on the day of paying.
WITH paid AS (
    SELECT * FROM payments WHERE status = 'success'
), located AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net,
        if(e.extract_id IS NULL, u.country, e.country) AS country
    FROM paid
    JOIN subscriptions USING (subscription_id)
    JOIN users u USING (user_id)
    LEFT JOIN user_extracts e ON e.user_id = u.user_id AND extracted_at::DATE <= payment_date
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY extracted_at DESC, extract_id DESC
    ) = 1
)
SELECT country, date_trunc('month', payment_date)::DATE AS month,
    sum(net)::BIGINT AS revenue, count(DISTINCT subscription_id) AS active_subscriptions
FROM located
GROUP BY ALL
