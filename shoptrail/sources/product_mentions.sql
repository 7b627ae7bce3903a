-- One row for each time a product is clicked, ordered or paid for.
-- uses: listed_actions
SELECT user_id, click_product_id AS product_id, 'click' AS behaviour FROM listed_actions WHERE click_product_id <> -1
UNION ALL SELECT user_id, unnest(order_product_ids), 'order' FROM listed_actions
UNION ALL SELECT user_id, unnest(pay_product_ids), 'pay' FROM listed_actions
