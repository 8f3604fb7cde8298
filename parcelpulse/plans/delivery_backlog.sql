WITH parsed AS (
    SELECT order_id, customer_id, order_status, row_number() OVER () AS pos,
           try_strptime(regexp_extract(order_purchase_timestamp, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS purchased,
           try_strptime(regexp_extract(order_delivered_customer_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS delivered,
           try_strptime(regexp_extract(order_estimated_delivery_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS estimated
    FROM shop_orders
),
kept AS (
    SELECT * FROM parsed
    WHERE purchased IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') AND (order_status <> 'delivered' OR delivered IS NOT NULL)
),
days AS (
    SELECT unnest(generate_series(min(purchased)::DATE::TIMESTAMP, max(purchased)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM kept
),
arrivals AS (SELECT date_trunc('day', delivered) AS arrived, count(*) AS n FROM kept GROUP BY 1)
SELECT day::DATE AS day,
       count(*) FILTER (purchased >= day) AS purchased_orders,
       any_value(coalesce(n, 0)) AS delivered_orders,
       count(*) FILTER (delivered IS NULL OR delivered >= day + INTERVAL 1 DAY) AS open_orders,
       count(*) FILTER ((delivered IS NULL OR delivered >= day + INTERVAL 1 DAY) AND estimated + INTERVAL 24 HOUR <= day + INTERVAL 1 DAY) AS overdue_orders
FROM days JOIN kept ON purchased < day + INTERVAL 1 DAY LEFT JOIN arrivals ON arrived = day
GROUP BY day
