WITH RECURSIVE
    logins AS (SELECT DISTINCT session_id, user_id FROM user_visit_action),
    links AS (
        SELECT DISTINCT one.user_id, other.user_id AS neighbour
        FROM logins AS one JOIN logins AS other USING (session_id)
        WHERE session_id <> ''
    ),
    reached(user_id, origin) AS (
        SELECT user_id, user_id FROM logins
        UNION
        SELECT neighbour, origin FROM reached JOIN links USING (user_id) WHERE origin < neighbour
    )
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
