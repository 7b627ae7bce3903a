-- uses: listed_actions
SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS place, *
FROM (
    SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS order_count,
           count(*) FILTER (kind = 'pay') AS pay_count
    FROM (
        SELECT click_category_id AS category_id, 'click' AS kind FROM listed_actions WHERE click_category_id <> -1
        UNION ALL SELECT unnest(order_category_ids), 'order' FROM listed_actions
        UNION ALL SELECT unnest(pay_category_ids), 'pay' FROM listed_actions
    )
    GROUP BY category_id
)
QUALIFY place <= 10
