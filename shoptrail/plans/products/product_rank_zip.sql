-- uses: product_mentions
SELECT *
FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, product_id) AS place,
           product_id AS clicked_product_id, count(*) AS click_count
    FROM product_mentions WHERE behaviour = 'click' GROUP BY product_id
)
FULL JOIN (
    SELECT row_number() OVER (ORDER BY count(*) DESC, product_id) AS place,
           product_id AS paid_product_id, count(*) AS pay_count
    FROM product_mentions WHERE behaviour = 'pay' GROUP BY product_id
) USING (place)
