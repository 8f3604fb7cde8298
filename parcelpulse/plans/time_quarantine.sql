SELECT order_id, 'order_purchase_timestamp' AS column_name, CAST(order_purchase_timestamp AS VARCHAR) AS raw_text
FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL AND NOT regexp_matches(order_purchase_timestamp, '^\s*$')
  AND try_strptime(regexp_extract(order_purchase_timestamp, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') IS NULL
UNION ALL
SELECT order_id, 'order_approved_at' AS column_name, CAST(order_approved_at AS VARCHAR) AS raw_text
FROM shop_orders
WHERE order_approved_at IS NOT NULL AND NOT regexp_matches(order_approved_at, '^\s*$')
  AND try_strptime(regexp_extract(order_approved_at, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') IS NULL
UNION ALL
SELECT order_id, 'order_delivered_carrier_date' AS column_name, CAST(order_delivered_carrier_date AS VARCHAR) AS raw_text
FROM shop_orders
WHERE order_delivered_carrier_date IS NOT NULL AND NOT regexp_matches(order_delivered_carrier_date, '^\s*$')
  AND try_strptime(regexp_extract(order_delivered_carrier_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') IS NULL
UNION ALL
SELECT order_id, 'order_delivered_customer_date' AS column_name, CAST(order_delivered_customer_date AS VARCHAR) AS raw_text
FROM shop_orders
WHERE order_delivered_customer_date IS NOT NULL AND NOT regexp_matches(order_delivered_customer_date, '^\s*$')
  AND try_strptime(regexp_extract(order_delivered_customer_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') IS NULL
UNION ALL
SELECT order_id, 'order_estimated_delivery_date' AS column_name, CAST(order_estimated_delivery_date AS VARCHAR) AS raw_text
FROM shop_orders
WHERE order_estimated_delivery_date IS NOT NULL AND NOT regexp_matches(order_estimated_delivery_date, '^\s*$')
  AND try_strptime(regexp_extract(order_estimated_delivery_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') IS NULL
