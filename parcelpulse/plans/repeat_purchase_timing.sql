WITH parsed AS (
    SELECT order_id, customer_id, order_status,
           row_number() OVER () - 1 AS source_row,
           try_strptime(regexp_extract(order_purchase_timestamp, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS purchased,
           try_strptime(regexp_extract(order_delivered_customer_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS delivered,
           try_strptime(regexp_extract(order_estimated_delivery_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS estimated
    FROM shop_orders
),
clean AS (
    SELECT *, CASE WHEN date_sub('day', estimated, delivered) > 0 THEN 'Late' ELSE 'On time or early' END AS late_delivery
    FROM parsed
    WHERE order_status = 'delivered' AND delivered IS NOT NULL AND estimated IS NOT NULL
),
ranked AS (
    SELECT cu.customer_unique_id AS person, c.purchased, c.late_delivery,
           row_number() OVER (PARTITION BY cu.customer_unique_id ORDER BY c.purchased, c.source_row) AS place
    FROM clean c LEFT JOIN shop_customers cu USING (customer_id)
    WHERE c.purchased IS NOT NULL
),
people AS (
    SELECT person, max(late_delivery) FILTER (place = 1) AS first_late_delivery, min(purchased) AS first_at,
           max(purchased) FILTER (place = 2) AS second_at
    FROM ranked GROUP BY person
),
spans AS (
    SELECT first_late_delivery, second_at IS NOT NULL AS returned,
           CAST(date_sub('day', first_at, coalesce(second_at, (SELECT max(purchased) FROM ranked))) AS INTEGER) AS days
    FROM people
),
counts AS (SELECT first_late_delivery, days, count(*) AS n, count(*) FILTER (returned) AS returned FROM spans GROUP BY ALL),
risk AS (
    SELECT first_late_delivery, days, CAST(sum(n) OVER (PARTITION BY first_late_delivery ORDER BY days DESC) AS BIGINT) AS at_risk, returned
    FROM counts
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (PARTITION BY first_late_delivery ORDER BY days) AS share_returned
FROM risk WHERE returned > 0
