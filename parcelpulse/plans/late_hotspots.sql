WITH parsed AS (
    SELECT order_id, customer_id, order_status, row_number() OVER () AS pos,
           try_strptime(regexp_extract(order_purchase_timestamp, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS purchased,
           try_strptime(regexp_extract(order_delivered_customer_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS delivered,
           try_strptime(regexp_extract(order_estimated_delivery_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS estimated
    FROM shop_orders
),
clean AS (
    SELECT *, delivered >= estimated + INTERVAL 24 HOUR AS late
    FROM parsed
    WHERE order_status = 'delivered' AND delivered IS NOT NULL AND estimated IS NOT NULL
),
goods AS (
    SELECT DISTINCT l.order_id, l.seller_id AS seller, CASE WHEN p.product_id IS NOT NULL THEN coalesce(n.product_category_name_english, 'unknown') END AS category
    FROM order_lines l LEFT JOIN shop_products p USING (product_id) LEFT JOIN category_names n USING (product_category_name)
),
lines AS (
    SELECT order_id, late, customer_state AS state, strftime(purchased, '%Y-%m') AS month, seller, category
    FROM clean LEFT JOIN shop_customers USING (customer_id) LEFT JOIN goods USING (order_id)
),
members AS (
    SELECT 'category' AS kind_1, category AS value_1, NULL::VARCHAR AS kind_2, NULL::VARCHAR AS value_2, order_id, late FROM lines
    UNION ALL SELECT 'month' AS kind_1, month AS value_1, NULL::VARCHAR AS kind_2, NULL::VARCHAR AS value_2, order_id, late FROM lines
    UNION ALL SELECT 'seller' AS kind_1, seller AS value_1, NULL::VARCHAR AS kind_2, NULL::VARCHAR AS value_2, order_id, late FROM lines
    UNION ALL SELECT 'state' AS kind_1, state AS value_1, NULL::VARCHAR AS kind_2, NULL::VARCHAR AS value_2, order_id, late FROM lines
    UNION ALL SELECT 'category', category, 'month', month, order_id, late FROM lines
    UNION ALL SELECT 'category', category, 'seller', seller, order_id, late FROM lines
    UNION ALL SELECT 'category', category, 'state', state, order_id, late FROM lines
    UNION ALL SELECT 'month', month, 'seller', seller, order_id, late FROM lines
    UNION ALL SELECT 'month', month, 'state', state, order_id, late FROM lines
    UNION ALL SELECT 'seller', seller, 'state', state, order_id, late FROM lines
),
groups AS (
    SELECT kind_1, value_1, kind_2, value_2, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (late) AS late_orders
    FROM members GROUP BY ALL
),
overall AS (SELECT avg(late::INT) AS share FROM clean),
outcomes AS (SELECT DISTINCT orders, late_orders FROM groups),
-- Adds up the chances of every number of late orders from the one seen to all.
chances AS (
    SELECT orders, late_orders, CASE WHEN late_orders = 0 THEN 1 ELSE least(1, sum(exp(
               lgamma(orders + 1) - CASE WHEN k = 0 THEN 0 ELSE lgamma(k + 1) END - lgamma(orders - k + 1)
               + k * ln(share) + (orders - k) * ln(1 - share)))) END AS p_value
    FROM (SELECT *, unnest(range(late_orders, orders + 1)) AS k FROM outcomes), overall GROUP BY orders, late_orders
),
tested AS (SELECT * FROM groups JOIN chances USING (orders, late_orders)),
levels AS (SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS level FROM tested)
SELECT kind_1, value_1, kind_2, value_2, orders, late_orders, p_value,
       least(1, min(level) OVER (ORDER BY p_value DESC)) AS adjusted_p
FROM levels
