-- Each column of the raw copies with its place, its type and its nulls.
WITH counted(table_name, row_count, names, types, filled) AS (
    SELECT 'raw_users', count(*),
        ['user_id', 'email', 'country', 'marketing_channel', 'signup_date', 'created_at'],
        ['bigint', 'string', 'string', 'string', 'date', 'timestamp_ntz'],
        [count(user_id), count(email), count(country), count(marketing_channel),
            count(signup_date), count(created_at)]
    FROM users
    UNION ALL
    SELECT 'raw_subscriptions', count(*),
        ['subscription_id', 'user_id', 'plan_type', 'start_date', 'status', 'cancelled_at',
            'created_at'],
        ['bigint', 'bigint', 'string', 'date', 'string', 'date', 'timestamp_ntz'],
        [count(subscription_id), count(user_id), count(plan_type), count(start_date), count(status),
            count(cancelled_at), count(created_at)]
    FROM subscriptions
    UNION ALL
    SELECT 'raw_payments', count(*),
        ['payment_id', 'subscription_id', 'amount', 'payment_date', 'status', 'refund_flag',
            'created_at'],
        ['bigint', 'bigint', 'bigint', 'date', 'string', 'boolean', 'timestamp_ntz'],
        [count(payment_id), count(subscription_id), count(amount), count(payment_date),
            count(status), count(refund_flag), count(created_at)]
    FROM payments
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position,
    unnest(types) AS data_type, row_count, row_count - unnest(filled) AS null_count
FROM counted
