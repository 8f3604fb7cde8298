WITH parsed AS (
    SELECT order_id, customer_id, order_status,
           row_number() OVER () - 1 AS source_row,
           try_strptime(regexp_extract(order_purchase_timestamp, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS purchased,
           try_strptime(regexp_extract(order_delivered_customer_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS delivered,
           try_strptime(regexp_extract(order_estimated_delivery_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS estimated
    FROM shop_orders
),
first_review AS (
    SELECT order_id, review_score FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews) r
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1
),
outcomes AS (
    SELECT order_id, customer_unique_id, customer_state, CAST(date_trunc('month', purchased) AS DATE) AS purchase_month,
           CASE WHEN order_status = 'delivered' THEN CAST(date_sub('day', estimated, delivered) AS INTEGER) END AS delivery_delay_days
    FROM parsed LEFT JOIN shop_customers USING (customer_id)
),
lines AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines)
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(n.product_category_name_english, 'unknown') END AS product_category_name_english,
       l.price, l.freight_value, o.customer_unique_id, o.customer_state, o.purchase_month, o.delivery_delay_days,
       CASE WHEN o.delivery_delay_days > 0 THEN 'Late' WHEN o.delivery_delay_days <= 0 THEN 'On time or early' END AS late_delivery,
       r.review_score
FROM lines l LEFT JOIN outcomes o USING (order_id) LEFT JOIN first_review r USING (order_id)
LEFT JOIN shop_products p ON p.product_id = l.product_id LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
