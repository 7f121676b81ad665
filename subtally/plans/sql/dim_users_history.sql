-- Each user's values with the periods that they held for.
WITH pulls AS (
    SELECT * FROM user_extracts
    QUALIFY row_number() OVER (PARTITION BY user_id, extracted_at ORDER BY extract_id DESC) = 1
), changes AS (
    SELECT * FROM pulls
    WINDOW w AS (PARTITION BY user_id ORDER BY extracted_at)
    QUALIFY email IS DISTINCT FROM lag(email) OVER w
        OR country IS DISTINCT FROM lag(country) OVER w
        OR marketing_channel IS DISTINCT FROM lag(marketing_channel) OVER w
        OR signup_date IS DISTINCT FROM lag(signup_date) OVER w
)
SELECT user_id, (row_number() OVER w)::INT AS version,
    * EXCLUDE (user_id, extract_id, extracted_at),
    extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY user_id ORDER BY extracted_at)
