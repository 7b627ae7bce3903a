-- uses: product_mentions
SELECT DISTINCT * FROM product_mentions
