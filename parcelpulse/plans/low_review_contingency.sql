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
lab AS (SELECT late_delivery, CASE WHEN review_score <= 3 THEN 'Low (1-3)' ELSE 'High (4-5)' END AS low_review FROM scored),
counts AS (SELECT late_delivery, low_review, count(*) AS n FROM lab GROUP BY ALL)
SELECT ra.late_delivery, cb.low_review, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT DISTINCT late_delivery FROM counts) ra CROSS JOIN (SELECT DISTINCT low_review FROM counts) cb
LEFT JOIN counts c ON c.late_delivery = ra.late_delivery AND c.low_review = cb.low_review
