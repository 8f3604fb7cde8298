WITH untranslated AS (
    SELECT p.product_id, p.product_category_name FROM shop_products p
    WHERE p.product_category_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM category_names c WHERE c.product_category_name = p.product_category_name)
),
lines AS (SELECT product_id, count(*) AS n FROM order_lines GROUP BY product_id)
SELECT u.product_category_name, CAST(count(*) AS BIGINT) AS products, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines
FROM untranslated u LEFT JOIN lines l USING (product_id) GROUP BY u.product_category_name
