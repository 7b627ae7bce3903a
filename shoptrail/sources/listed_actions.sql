-- All actions, with their four lists as arrays of ids.
SELECT * EXCLUDE (order_category_ids, order_product_ids, pay_category_ids, pay_product_ids),
       [
           trim(piece)::BIGINT
           FOR piece IN string_split(coalesce(COLUMNS('^.*_ids$'), ''), ',')
           IF regexp_full_match(piece, ' *\d{1,18} *')
       ] AS '\0'
FROM user_visit_action
