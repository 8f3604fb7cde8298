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
first_review AS (
    SELECT order_id, review_score FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews) r
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1
),
cells AS (
    SELECT cu.customer_state, date_trunc('month', purchased) AS purchase_month,
           CAST(count(*) FILTER (late_delivery = 'Late' AND review_score <= 3) AS DOUBLE) AS a,
           CAST(count(*) FILTER (late_delivery = 'Late' AND review_score > 3) AS DOUBLE) AS b,
           CAST(count(*) FILTER (late_delivery <> 'Late' AND review_score <= 3) AS DOUBLE) AS c,
           CAST(count(*) FILTER (late_delivery <> 'Late' AND review_score > 3) AS DOUBLE) AS d,
           CAST(count(*) AS DOUBLE) AS n
    FROM clean JOIN first_review USING (order_id) LEFT JOIN shop_customers cu USING (customer_id)
    WHERE review_score IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
),
sums AS (
    SELECT count(*) AS strata, CAST(coalesce(sum(n), 0) AS BIGINT) AS orders,
           sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
           sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
           abs(sum(a - (a + b) * (a + c) / n)) AS excess,
           sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))) AS variance
    FROM cells
),
tested AS (
    SELECT *, power(excess - CASE WHEN excess < 0.5 THEN 0 ELSE 0.5 END, 2) / nullif(variance, 0) AS statistic FROM sums
)
SELECT strata, orders, crude_odds_ratio, odds_ratio, statistic,
       ((1.0 / (1.0 + 0.5 * (sqrt(statistic / 2)))) * exp(-(sqrt(statistic / 2))*(sqrt(statistic / 2)) + -1.26551223+(1.0 / (1.0 + 0.5 * (sqrt(statistic / 2))))*(1.00002368+(1.0 / (1.0 + 0.5 * (sqrt(statistic / 2))))*(0.37409196+(1.0 / (1.0 + 0.5 * (sqrt(statistic / 2))))*(0.09678418+(1.0 / (1.0 + 0.5 * (sqrt(statistic / 2))))*(-0.18628806+(1.0 / (1.0 + 0.5 * (sqrt(statistic / 2))))*(0.27886807+(1.0 / (1.0 + 0.5 * (sqrt(statistic / 2))))*(-1.13520398+(1.0 / (1.0 + 0.5 * (sqrt(statistic / 2))))*(1.48851587+(1.0 / (1.0 + 0.5 * (sqrt(statistic / 2))))*(-0.82215223+(1.0 / (1.0 + 0.5 * (sqrt(statistic / 2))))*0.17087277)))))))))) AS p_value
FROM tested
