-- uses: product_mentions
SELECT user_id, product_id
FROM (SELECT * FROM product_mentions WHERE behaviour = 'order')
ANTI JOIN (SELECT * FROM product_mentions WHERE behaviour = 'pay') USING (user_id, product_id)
