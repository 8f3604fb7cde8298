SELECT 'shop_orders.customer_id' AS link, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_customers x WHERE x.customer_id = ch.customer_id)) AS BIGINT) AS orphan_rows
FROM shop_orders ch WHERE ch.customer_id IS NOT NULL
UNION ALL
SELECT 'order_lines.order_id' AS link, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.order_id = ch.order_id)) AS BIGINT) AS orphan_rows
FROM order_lines ch WHERE ch.order_id IS NOT NULL
UNION ALL
SELECT 'order_reviews.order_id' AS link, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.order_id = ch.order_id)) AS BIGINT) AS orphan_rows
FROM order_reviews ch WHERE ch.order_id IS NOT NULL
UNION ALL
SELECT 'order_lines.product_id' AS link, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_products x WHERE x.product_id = ch.product_id)) AS BIGINT) AS orphan_rows
FROM order_lines ch WHERE ch.product_id IS NOT NULL
UNION ALL
SELECT 'shop_products.product_category_name' AS link, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM category_names x WHERE x.product_category_name = ch.product_category_name)) AS BIGINT) AS orphan_rows
FROM shop_products ch WHERE ch.product_category_name IS NOT NULL
