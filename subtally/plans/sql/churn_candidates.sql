-- The running subscriptions that are at least 30 days old on the run day.
SELECT subscription_id, plan_type, start_date
FROM subscriptions
WHERE start_date + 30 <= DATE '2025-06-20' AND cancelled_at IS NULL AND status = 'active'
