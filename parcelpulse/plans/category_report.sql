SELECT product_category_name_english, orders_in_category, revenue_in_category, late_rate, mean_review, position, label
FROM (
WITH parsed AS (
    SELECT order_id, customer_id, order_status,
           row_number() OVER () - 1 AS source_row,
           try_strptime(regexp_extract(order_purchase_timestamp, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS purchased,
           try_strptime(regexp_extract(order_delivered_customer_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS delivered,
           try_strptime(regexp_extract(order_estimated_delivery_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS estimated
    FROM shop_orders
),
clean AS (
    SELECT order_id, customer_id, source_row, purchased, delivered, estimated,
           CAST(date_sub('day', estimated, delivered) AS INTEGER) AS delivery_delay_days,
           CASE WHEN date_sub('day', estimated, delivered) > 0 THEN 'Late' ELSE 'On time or early' END AS late_delivery
    FROM parsed
    WHERE order_status = 'delivered' AND delivered IS NOT NULL AND estimated IS NOT NULL
),
first_review AS (
    SELECT order_id, review_id, review_score, review_creation_date
    FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews) r
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1
),
scored AS (
    SELECT c.*, f.review_score
    FROM clean c JOIN first_review f USING (order_id)
    WHERE f.review_score IS NOT NULL
),
product_cat AS (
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
kpis AS (
    SELECT p.product_category_name_english,
           CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders_in_category,
           CAST(coalesce(sum(p.category_revenue), 0) AS DECIMAL(22,2)) AS revenue_in_category,
           avg(CASE WHEN s.late_delivery IS NULL THEN NULL WHEN s.late_delivery = 'Late' THEN 1.0 ELSE 0.0 END) AS late_rate,
           avg(s.review_score) AS mean_review
    FROM pairs p LEFT JOIN scored s USING (order_id)
    GROUP BY p.product_category_name_english
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY revenue_in_category DESC, product_category_name_english ASC NULLS LAST) AS position FROM kpis
)
SELECT CAST(position AS INTEGER) AS position, product_category_name_english, orders_in_category, revenue_in_category,
       late_rate, mean_review,
       'Late: ' || coalesce(printf('%.0f', round_even(100 * late_rate, 0)) || '%', 'NA') || ' | Avg review: ' ||
       coalesce(regexp_replace(regexp_replace(CAST(CAST(round_even(mean_review, 2) AS DECIMAL(18,2)) AS VARCHAR), '0+$', ''), '\.$', ''), 'NA') AS label
FROM ranked WHERE position <= 10
) AS result
