-- The subscriptions with at least two failures since their last success.
WITH since_last_success AS (
    SELECT * FROM (SELECT DISTINCT * FROM charge_results)
    WHERE subscription_id IS NOT NULL AND outcome IN ('success', 'failed')
    QUALIFY bool_and(outcome = 'failed') OVER (
        PARTITION BY subscription_id ORDER BY occurred_at DESC, event_id DESC
    )
)
SELECT subscription_id, count(*) AS failures,
    min(occurred_at) AS first_failed_at, max(occurred_at) AS last_failed_at
FROM since_last_success
GROUP BY subscription_id
HAVING count(*) >= 2
