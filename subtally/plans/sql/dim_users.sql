-- One row per distinct description of a user.
SELECT * EXCLUDE (created_at) FROM users GROUP BY ALL
