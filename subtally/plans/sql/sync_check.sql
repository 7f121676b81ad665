-- The number of rows in the daily revenue mart.
SELECT 'mart_mrr_daily' AS table_name, count(DISTINCT (payment_date, plan_type)) AS row_count
FROM payments p JOIN subscriptions USING (subscription_id)
WHERE p.status = 'success'
