-- The timed actions that belong to a session, with their kinds.
-- uses: timed_actions
SELECT *,
       coalesce(search_keyword <> '', false) AS is_search,
       click_product_id <> -1 AS is_click,
       coalesce(order_product_ids <> '', false) AS is_order,
       coalesce(pay_product_ids <> '', false) AS is_pay
FROM timed_actions
WHERE session_id <> ''
