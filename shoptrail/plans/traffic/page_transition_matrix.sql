-- uses: page_moves
SELECT from_page, to_page, count(*) AS move_count, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       avg(seconds) AS avg_seconds
FROM page_moves
GROUP BY from_page, to_page
