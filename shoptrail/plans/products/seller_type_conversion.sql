-- uses: product_mentions, product_sellers
SELECT coalesce(product_sellers.seller_type, 'unknown') AS seller_type, count(DISTINCT product_id) AS product_count,
       count(*) FILTER (behaviour = 'click') AS click_count, count(*) FILTER (behaviour = 'order') AS order_count,
       count(*) FILTER (behaviour = 'pay') AS pay_count, pay_count / nullif(order_count, 0) AS pay_rate
FROM product_mentions LEFT JOIN product_sellers USING (product_id)
GROUP BY 1
