WITH product_cat AS (
    SELECT p.product_id, coalesce(cn.product_category_name_english, 'unknown') AS product_category_name_english
    FROM shop_products p LEFT JOIN category_names cn ON p.product_category_name = cn.product_category_name
),
pairs AS (
    SELECT l.order_id, pc.product_category_name_english, count(*) AS n_lines,
           coalesce(sum(l.price), 0) AS item_value, coalesce(sum(l.freight_value), 0) AS freight
    FROM order_lines l LEFT JOIN product_cat pc USING (product_id)
    GROUP BY l.order_id, pc.product_category_name_english
),
per_category AS (
    SELECT product_category_name_english,
           CAST(count(*) AS BIGINT) AS orders_in_category,
           CAST(sum(n_lines) AS BIGINT) AS lines_in_category,
           CAST(sum(item_value) AS DECIMAL(22,2)) AS revenue_in_category,
           CAST(sum(freight) AS DECIMAL(22,2)) AS freight_in_category
    FROM pairs GROUP BY product_category_name_english
)
SELECT *, CAST(freight_in_category AS DOUBLE) / NULLIF(CAST(revenue_in_category AS DOUBLE), 0) AS freight_share
FROM per_category
