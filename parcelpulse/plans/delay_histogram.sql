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
rng AS (SELECT CAST(min(delivery_delay_days) AS DOUBLE) AS lo, CAST(max(delivery_delay_days) AS DOUBLE) AS hi FROM clean),
binned AS (
    SELECT CASE WHEN hi = lo THEN 0
                WHEN x = lo AND (2.0 * x * 59 - (hi - lo)) / (2.0 * (hi - lo)) = floor((2.0 * x * 59 - (hi - lo)) / (2.0 * (hi - lo)))
                  THEN CAST(ceil((2.0 * x * 59 - (hi - lo)) / (2.0 * (hi - lo))) AS BIGINT) + 1
                ELSE CAST(ceil((2.0 * x * 59 - (hi - lo)) / (2.0 * (hi - lo))) AS BIGINT) END AS k
    FROM (SELECT CAST(delivery_delay_days AS DOUBLE) AS x FROM clean) v, rng
),
counts AS (SELECT k, count(*) AS n FROM binned GROUP BY k),
grid AS (SELECT unnest(range((SELECT min(k) FROM counts), (SELECT max(k) FROM counts) + 1)) AS k),
geo AS (SELECT CASE WHEN hi > lo THEN (hi - lo) / 59 ELSE 0.1 END AS w, CASE WHEN hi > lo THEN 0.0 ELSE lo END AS shift FROM rng)
SELECT (g.k - 0.5) * w + shift AS bin_lower, (g.k + 0.5) * w + shift AS bin_upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       ((g.k - 0.5) * w + shift < 30 AND (g.k + 0.5) * w + shift > -30) AS in_view
FROM grid g CROSS JOIN geo LEFT JOIN counts c USING (k)
