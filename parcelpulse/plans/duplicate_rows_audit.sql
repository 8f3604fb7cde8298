SELECT 'shop_orders' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM shop_orders) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_customers' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM shop_customers) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'order_lines' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM order_lines) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM order_reviews) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT review_id FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_products' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM shop_products) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM shop_products)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'category_names' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM category_names) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM category_names)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1)) AS repeated_keys
