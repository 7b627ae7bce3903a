-- The sessions of November 2019 whose users are aged 20 to 50.
-- uses: session_actions
SELECT session_id, user_id, min(ts) AS start_time, date_diff('second', min(ts), max(ts)) AS visit, count(*) AS step
FROM session_actions JOIN user_info USING (user_id)
WHERE action_date BETWEEN '2019-11-01' AND '2019-11-30' AND age BETWEEN 20 AND 50
GROUP BY session_id, user_id
