-- uses: valid_clicks
WITH traits AS (
    SELECT user_id, trait, coalesce(nullif(written, ''), 'unknown') AS trait_value
    FROM (
        SELECT user_id, unnest(['age', 'professional', 'sex', 'city']) AS trait,
               unnest([age::VARCHAR, professional, sex, city]) AS written
        FROM user_info
    )
), population AS (
    SELECT trait, trait_value, count(*) / (SELECT count(*) FROM user_info) AS share FROM traits GROUP BY 1, 2
), audiences AS (
    SELECT adid, trait, trait_value, count(DISTINCT user_id) AS user_count
    FROM valid_clicks JOIN traits USING (user_id)
    GROUP BY ALL
)
SELECT audiences.*, user_count / sum(user_count) OVER (PARTITION BY adid, trait) AS audience_share,
       audience_share / share AS lift
FROM audiences JOIN population USING (trait, trait_value)
