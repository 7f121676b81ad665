-- Revenue of each subscription's first paid day, and of its later ones.
WITH paid AS (
    SELECT subscription_id, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments WHERE status = 'success'
), ranked AS (
    SELECT net, rank() OVER (PARTITION BY subscription_id ORDER BY payment_date) AS place
    FROM paid WHERE subscription_id IS NOT NULL
)
SELECT if(place = 1, 'First Payment', 'Renewal Payment') AS payment_type,
    sum(net)::BIGINT AS revenue, count(*) AS payment_count
FROM ranked
GROUP BY ALL
