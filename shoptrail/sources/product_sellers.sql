-- Each product with its seller type.
SELECT product_id, product_name,
       CASE json_extract(TRY_CAST(extend_info AS JSON), '$.product_status')::VARCHAR
           WHEN '0' THEN 'self' WHEN '1' THEN 'third party' END AS seller_type
FROM product_info
