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
per_value AS (
    SELECT review_score AS v, CAST(count(*) AS DOUBLE) AS t,
           CAST(count(*) FILTER (WHERE late_delivery = 'Late') AS DOUBLE) AS cx,
           CAST(count(*) FILTER (WHERE late_delivery = 'On time or early') AS DOUBLE) AS cy
    FROM scored GROUP BY review_score
),
ranked AS (
    SELECT *, coalesce(sum(t) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + (t + 1) / 2 AS midrank
    FROM per_value
),
s AS (
    SELECT sum(cx) AS nx, sum(cy) AS ny, sum(t) AS nn, sum(cx * midrank) AS rx, sum(t * t * t - t) AS ties FROM ranked
),
w AS (
    SELECT nx, ny, rx - nx * (nx + 1) / 2 AS stat,
           nx * ny / 12 * (nn + 1 - ties / (nn * (nn - 1))) AS var
    FROM s
),
z AS (
    SELECT nx, ny, stat,
           CASE WHEN var > 0 THEN ((stat - nx * ny / 2) - 0.5 * sign(stat - nx * ny / 2)) / sqrt(var) END AS z
    FROM w
)
SELECT CAST(nx AS BIGINT) AS n_x, CAST(ny AS BIGINT) AS n_y, stat AS statistic, z,
       ((1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * exp(-(abs(z) / sqrt(2))*(abs(z) / sqrt(2)) + -1.26551223+(1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2))))*(1.00002368+(1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2))))*(0.37409196+(1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2))))*(0.09678418+(1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2))))*(-0.18628806+(1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2))))*(0.27886807+(1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2))))*(-1.13520398+(1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2))))*(1.48851587+(1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2))))*(-0.82215223+(1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2))))*0.17087277)))))))))) AS p_value
FROM z
