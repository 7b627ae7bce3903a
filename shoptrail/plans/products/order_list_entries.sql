-- uses: listed_actions
SELECT session_id, user_id, behaviour, unnest(range(1, greatest(len(categories), len(products)) + 1)) AS entry_no,
       unnest(categories) AS category_id, unnest(products) AS product_id
FROM (
    SELECT session_id, user_id, 'order' AS behaviour, order_category_ids AS categories, order_product_ids AS products
    FROM listed_actions
    UNION ALL
    SELECT session_id, user_id, 'pay', pay_category_ids, pay_product_ids FROM listed_actions
)
