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
with_person AS (
    SELECT c.*, cu.customer_unique_id
    FROM clean c LEFT JOIN shop_customers cu USING (customer_id)
),
revenue AS (
    SELECT order_id, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS order_revenue
    FROM order_lines GROUP BY order_id
),
cohort_orders AS (
    SELECT p.order_id, p.customer_unique_id, r.order_revenue,
           CAST(date_trunc('month', p.purchased) AS DATE) AS order_month
    FROM with_person p LEFT JOIN revenue r USING (order_id)
),
person_cohort AS (
    SELECT customer_unique_id,
           CASE WHEN bool_or(order_month IS NULL) THEN NULL ELSE min(order_month) END AS cohort_month
    FROM cohort_orders GROUP BY customer_unique_id
),
order_cohorts AS (
    SELECT o.order_id, o.customer_unique_id, o.order_revenue, o.order_month, pc.cohort_month,
           CAST((year(o.order_month) - year(pc.cohort_month)) * 12 + (month(o.order_month) - month(pc.cohort_month)) AS INTEGER) AS months_since_cohort
    FROM cohort_orders o LEFT JOIN person_cohort pc ON o.customer_unique_id IS NOT DISTINCT FROM pc.customer_unique_id
),
cells AS (
    SELECT cohort_month, months_since_cohort,
           CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(22,2)) AS revenue
    FROM order_cohorts GROUP BY cohort_month, months_since_cohort
),
retention AS (
    SELECT c.*, m.revenue AS revenue_month0,
           CASE WHEN m.revenue IS NULL OR m.revenue = 0 THEN NULL
                ELSE CAST(c.revenue AS DOUBLE) / CAST(m.revenue AS DOUBLE) END AS revenue_retention
    FROM cells c LEFT JOIN (SELECT cohort_month, revenue FROM cells WHERE months_since_cohort = 0) m
      ON c.cohort_month IS NOT DISTINCT FROM m.cohort_month
)
SELECT months_since_cohort, avg(revenue_retention) AS avg_retention
FROM retention WHERE months_since_cohort IN (0, 1, 3, 6, 9, 12) GROUP BY months_since_cohort
