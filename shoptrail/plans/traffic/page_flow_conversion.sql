-- uses: page_moves
SELECT page AS from_page, page + 1 AS to_page, count(moves.from_page) AS from_views,
       count(*) FILTER (moves.to_page = page + 1) AS jump_count, jump_count / nullif(from_views, 0) AS conversion_rate
FROM range(1, 7) AS flow(page) LEFT JOIN page_moves AS moves ON moves.from_page = page
GROUP BY page
