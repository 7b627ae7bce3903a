SELECT city_id, city_name, category_id,
       (SELECT count(*) FROM user_visit_action WHERE city_id = city.city_id AND click_category_id = category_id)
           AS click_count
FROM city_area AS city,
     (SELECT DISTINCT click_category_id AS category_id FROM user_visit_action WHERE click_category_id <> -1)
