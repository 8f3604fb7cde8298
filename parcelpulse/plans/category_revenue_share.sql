WITH product_cat AS (
    SELECT p.product_id, coalesce(cn.product_category_name_english, 'unknown') AS product_category_name_english
    FROM shop_products p LEFT JOIN category_names cn ON p.product_category_name = cn.product_category_name
),
line_cat AS (
    SELECT l.order_id, l.price, pc.product_category_name_english
    FROM order_lines l LEFT JOIN product_cat pc USING (product_id)
),
pairs AS (
    SELECT order_id, product_category_name_english,
           CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS category_revenue
    FROM line_cat GROUP BY order_id, product_category_name_english
),
per AS (SELECT product_category_name_english, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue FROM line_cat GROUP BY ALL)
SELECT product_category_name_english, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
FROM per
