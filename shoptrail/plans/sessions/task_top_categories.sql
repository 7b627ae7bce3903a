-- uses: default_task_actions
SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS place, *
FROM (
    SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
    FROM (
        SELECT click_category_id AS category_id, 'click' AS kind FROM default_task_actions WHERE click_category_id <> -1
        UNION ALL
        SELECT trim(piece)::BIGINT, kind
        FROM (
            SELECT unnest(string_split(order_category_ids, ',')) AS piece, 'order' AS kind FROM default_task_actions
            UNION ALL SELECT unnest(string_split(pay_category_ids, ',')), 'pay' FROM default_task_actions
        )
        WHERE regexp_full_match(piece, ' *\d{1,18} *')
    )
    GROUP BY category_id
)
QUALIFY place <= 10
