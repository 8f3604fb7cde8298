SELECT 'order_purchase_timestamp' AS column_name, CAST(count(order_purchase_timestamp) AS BIGINT) AS present_text,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND try_strptime(regexp_extract(order_purchase_timestamp, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS unreadable
FROM shop_orders
UNION ALL
SELECT 'order_approved_at' AS column_name, CAST(count(order_approved_at) AS BIGINT) AS present_text,
       CAST(count(*) FILTER (WHERE order_approved_at IS NOT NULL AND try_strptime(regexp_extract(order_approved_at, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS unreadable
FROM shop_orders
UNION ALL
SELECT 'order_delivered_carrier_date' AS column_name, CAST(count(order_delivered_carrier_date) AS BIGINT) AS present_text,
       CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND try_strptime(regexp_extract(order_delivered_carrier_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS unreadable
FROM shop_orders
UNION ALL
SELECT 'order_delivered_customer_date' AS column_name, CAST(count(order_delivered_customer_date) AS BIGINT) AS present_text,
       CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND try_strptime(regexp_extract(order_delivered_customer_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS unreadable
FROM shop_orders
UNION ALL
SELECT 'order_estimated_delivery_date' AS column_name, CAST(count(order_estimated_delivery_date) AS BIGINT) AS present_text,
       CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND try_strptime(regexp_extract(order_estimated_delivery_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') IS NULL) AS BIGINT) AS unreadable
FROM shop_orders
