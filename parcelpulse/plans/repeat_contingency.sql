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
with_person AS (
    SELECT c.*, cu.customer_unique_id
    FROM clean c LEFT JOIN shop_customers cu USING (customer_id)
),
profile AS (
    SELECT customer_unique_id,
           arg_min(order_id, (purchased IS NULL, coalesce(purchased, TIMESTAMP '1970-01-01'), source_row)) AS first_order_id,
           arg_min(late_delivery, (purchased IS NULL, coalesce(purchased, TIMESTAMP '1970-01-01'), source_row)) AS first_late_delivery,
           count(*) AS delivered_orders,
           CAST(CASE WHEN count(*) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS repeat_customer
    FROM with_person
    GROUP BY customer_unique_id
),
counts AS (SELECT first_late_delivery, repeat_customer, count(*) AS n FROM profile GROUP BY ALL)
SELECT ra.first_late_delivery, cb.repeat_customer, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT DISTINCT first_late_delivery FROM counts) ra CROSS JOIN (SELECT DISTINCT repeat_customer FROM counts) cb
LEFT JOIN counts c ON c.first_late_delivery = ra.first_late_delivery AND c.repeat_customer = cb.repeat_customer
