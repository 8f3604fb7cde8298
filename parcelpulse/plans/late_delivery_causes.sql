WITH parsed AS (
    SELECT order_id,
           try_strptime(regexp_extract(order_purchase_timestamp, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS purchased,
           try_strptime(regexp_extract(order_approved_at, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS approved,
           try_strptime(regexp_extract(order_delivered_carrier_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS carried,
           try_strptime(regexp_extract(order_delivered_customer_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS delivered,
           try_strptime(regexp_extract(order_estimated_delivery_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS estimated
    FROM shop_orders
    WHERE order_status = 'delivered'
),
limits AS (
    SELECT order_id, min(try_strptime(regexp_extract(CAST(shipping_limit_date AS VARCHAR), '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S')) AS ship_by
    FROM order_lines
    GROUP BY order_id
)
SELECT CASE WHEN date_sub('day', estimated, delivered) > 0 THEN 'Late' ELSE 'On time or early' END AS late_delivery,
       carried > ship_by AS late_handover, count(*) AS orders,
       avg((epoch_us(approved) - epoch_us(purchased)) / 86400000000.0) AS mean_approval_days,
       avg((epoch_us(carried) - epoch_us(approved)) / 86400000000.0) AS mean_handover_days,
       avg((epoch_us(delivered) - epoch_us(carried)) / 86400000000.0) AS mean_transit_days,
       avg((epoch_us(estimated) - epoch_us(purchased)) / 86400000000.0) AS mean_promised_days
FROM parsed LEFT JOIN limits USING (order_id)
WHERE delivered IS NOT NULL AND estimated IS NOT NULL
GROUP BY ALL
