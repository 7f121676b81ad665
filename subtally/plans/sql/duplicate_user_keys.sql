-- The users whose extracts differ.
SELECT user_id, count(*) AS versions
FROM (SELECT DISTINCT * EXCLUDE (extract_id, extracted_at) FROM user_extracts)
GROUP BY user_id
HAVING count(*) > 1
