-- The subscriptions to bill again on the run day.
SELECT subscription_id, plan_type, start_date
FROM subscriptions
WHERE day(start_date) = 20 AND start_date < DATE '2025-06-20' AND status = 'active'
