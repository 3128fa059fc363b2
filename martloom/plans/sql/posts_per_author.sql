-- with: unwrap_api_posts, unwrap_api_users
SELECT source, user_id, known IS NOT NULL AS known_user, username,
       coalesce(written, 0) AS posts, coalesce(characters, 0)::BIGINT AS body_chars
FROM (
    SELECT source, user_id, true AS known, first(username ORDER BY position) AS username
    FROM unwrap_api_users GROUP BY source, user_id
)
FULL JOIN (
    SELECT source, user_id, count(*) AS written, sum(length(body)) AS characters
    FROM unwrap_api_posts GROUP BY source, user_id
) USING (source, user_id)
WHERE user_id IS NOT NULL
