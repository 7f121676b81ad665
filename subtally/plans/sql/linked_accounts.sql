-- The groups of users that chains of shared addresses link.
WITH RECURSIVE held AS (
    SELECT DISTINCT user_id,
        translate(regexp_replace(email, '^ +| +$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT user_id, email FROM users UNION SELECT user_id, email FROM user_extracts)
), spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY address) AS hub
    FROM held WHERE contains(address, '@')
), links(a, b) AS (
    SELECT user_id, hub FROM spokes UNION SELECT hub, user_id FROM spokes
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM held
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b
), grouped AS (
    SELECT user_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
