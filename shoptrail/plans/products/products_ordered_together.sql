-- uses: listed_actions
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, partner_id) AS place,
       partner_id, count(*) AS basket_count
FROM (
    SELECT product_id, unnest(basket) AS partner_id
    FROM (SELECT list_distinct(order_product_ids) AS basket, unnest(basket) AS product_id FROM listed_actions)
)
WHERE product_id <> partner_id
GROUP BY product_id, partner_id
QUALIFY place <= 5
