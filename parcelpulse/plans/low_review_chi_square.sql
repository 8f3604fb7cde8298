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
lab AS (SELECT late_delivery, CASE WHEN review_score <= 3 THEN 'Low (1-3)' ELSE 'High (4-5)' END AS low_review FROM scored),
counts AS (
    SELECT late_delivery AS a, low_review AS b, count(*) AS n FROM lab
    WHERE late_delivery IS NOT NULL AND low_review IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT ra.a, cb.b, CAST(coalesce(c.n, 0) AS DOUBLE) AS o
    FROM (SELECT DISTINCT a FROM counts) ra CROSS JOIN (SELECT DISTINCT b FROM counts) cb
    LEFT JOIN counts c ON c.a = ra.a AND c.b = cb.b
),
cells AS (
    SELECT o, sum(o) OVER (PARTITION BY a) * sum(o) OVER (PARTITION BY b) / sum(o) OVER () AS e,
           count(DISTINCT a) OVER () AS r, count(DISTINCT b) OVER () AS c
    FROM grid
),
t AS (
    SELECT max(r) AS r, max(c) AS c, min(e) AS min_expected,
           sum(power(abs(o - e) - CASE WHEN r = 2 AND c = 2 THEN least(0.5, abs(o - e)) ELSE 0 END, 2) / e) AS x2
    FROM cells
)
SELECT CASE WHEN (r - 1) * (c - 1) > 0 THEN x2 END AS statistic,
       CAST((r - 1) * (c - 1) AS INTEGER) AS dof,
       CASE WHEN (r - 1) * (c - 1) = 1 THEN ((1.0 / (1.0 + 0.5 * (sqrt(x2 / 2)))) * exp(-(sqrt(x2 / 2))*(sqrt(x2 / 2)) + -1.26551223+(1.0 / (1.0 + 0.5 * (sqrt(x2 / 2))))*(1.00002368+(1.0 / (1.0 + 0.5 * (sqrt(x2 / 2))))*(0.37409196+(1.0 / (1.0 + 0.5 * (sqrt(x2 / 2))))*(0.09678418+(1.0 / (1.0 + 0.5 * (sqrt(x2 / 2))))*(-0.18628806+(1.0 / (1.0 + 0.5 * (sqrt(x2 / 2))))*(0.27886807+(1.0 / (1.0 + 0.5 * (sqrt(x2 / 2))))*(-1.13520398+(1.0 / (1.0 + 0.5 * (sqrt(x2 / 2))))*(1.48851587+(1.0 / (1.0 + 0.5 * (sqrt(x2 / 2))))*(-0.82215223+(1.0 / (1.0 + 0.5 * (sqrt(x2 / 2))))*0.17087277)))))))))) END AS p_value,
       min_expected
FROM t
