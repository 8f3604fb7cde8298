WITH parsed AS (
    SELECT order_id, customer_id, order_status,
           row_number() OVER () - 1 AS source_row,
           try_strptime(regexp_extract(order_purchase_timestamp, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS purchased,
           try_strptime(regexp_extract(order_delivered_customer_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS delivered,
           try_strptime(regexp_extract(order_estimated_delivery_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS estimated
    FROM shop_orders
),
s AS (
    SELECT CAST(count(*) AS DOUBLE) AS raw,
           CAST(count(*) FILTER (WHERE delivered IS NOT NULL AND estimated IS NOT NULL) AS DOUBLE) AS clean
    FROM parsed WHERE order_status = 'delivered'
)
SELECT 'Delivered orders (raw)' AS metric, raw AS value FROM s
UNION ALL SELECT 'Delivered orders after dropping missing dates', clean FROM s
UNION ALL SELECT 'Share retained', CASE WHEN raw = 0 THEN NULL ELSE round_even(clean / raw, 4) END FROM s
