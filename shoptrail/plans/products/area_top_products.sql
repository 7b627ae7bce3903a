-- uses: product_sellers
SELECT area, place, product_id, click_count, product_name, seller_type AS product_status
FROM (
    SELECT area, click_product_id AS product_id, count(*) AS click_count,
           row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, click_product_id) AS place
    FROM user_visit_action JOIN city_area USING (city_id)
    WHERE click_product_id <> -1
    GROUP BY area, click_product_id
)
LEFT JOIN product_sellers USING (product_id)
WHERE place <= 3
