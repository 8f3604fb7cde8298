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
outcomes AS (
    SELECT c.order_id, c.late_delivery, f.review_score
    FROM clean c LEFT JOIN first_review f USING (order_id)
),
pairs AS (
    SELECT order_id, seller_id, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS seller_revenue
    FROM order_lines GROUP BY order_id, seller_id
)
SELECT p.seller_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(p.seller_revenue), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(count(o.late_delivery) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE o.late_delivery = 'Late') AS BIGINT) AS late_orders,
       avg(CASE WHEN o.late_delivery IS NULL THEN NULL WHEN o.late_delivery = 'Late' THEN 1.0 ELSE 0.0 END) AS late_rate,
       avg(o.review_score) AS mean_review
FROM pairs p LEFT JOIN outcomes o USING (order_id)
GROUP BY p.seller_id
