WITH parsed AS (
    SELECT order_id, customer_id, order_status,
           row_number() OVER () - 1 AS source_row,
           try_strptime(regexp_extract(order_purchase_timestamp, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS purchased,
           try_strptime(regexp_extract(order_delivered_customer_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS delivered,
           try_strptime(regexp_extract(order_estimated_delivery_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS estimated
    FROM shop_orders
)
SELECT order_id, customer_id, estimated + INTERVAL 24 HOUR AS alert_time, delivered AS delivered_at
FROM parsed
WHERE estimated + INTERVAL 24 HOUR <= (SELECT max(purchased) FROM parsed)
  AND (delivered IS NULL OR delivered >= estimated + INTERVAL 24 HOUR)
  AND (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
  AND NOT (order_status = 'delivered' AND delivered IS NULL)
