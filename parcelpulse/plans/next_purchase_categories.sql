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
known AS (
    SELECT c.*, customer_unique_id AS person
    FROM clean c JOIN shop_customers USING (customer_id) WHERE purchased IS NOT NULL
),
goods AS (
    SELECT DISTINCT l.order_id, CASE WHEN p.product_id IS NOT NULL THEN coalesce(n.product_category_name_english, 'unknown') END AS category
    FROM order_lines l LEFT JOIN shop_products p USING (product_id) LEFT JOIN category_names n USING (product_category_name)
),
moves AS (
    SELECT order_id, next_id FROM (SELECT order_id, lead(order_id) OVER (PARTITION BY person ORDER BY purchased, pos) AS next_id FROM known)
    WHERE next_id IS NOT NULL
),
bought AS (SELECT category, count(*) AS n FROM moves JOIN goods USING (order_id) GROUP BY category),
came AS (SELECT category, count(*) AS n FROM moves JOIN goods g ON g.order_id = next_id GROUP BY category),
cells AS (
    SELECT a.category, b.category AS next_category, count(*) AS moves
    FROM moves m JOIN goods a ON a.order_id = m.order_id JOIN goods b ON b.order_id = m.next_id GROUP BY 1, 2
)
SELECT c.category, next_category, moves, moves / bought.n AS share,
       (moves / bought.n) / (came.n / (SELECT count(*) FROM moves)) AS lift
FROM cells c JOIN bought ON bought.category IS NOT DISTINCT FROM c.category
JOIN came ON came.category IS NOT DISTINCT FROM next_category
