WITH parsed AS (
    SELECT order_id, customer_id, order_status, row_number() OVER () AS pos,
           try_strptime(regexp_extract(order_purchase_timestamp, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS purchased,
           try_strptime(regexp_extract(order_delivered_customer_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS delivered,
           try_strptime(regexp_extract(order_estimated_delivery_date, '^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S') AS estimated
    FROM shop_orders
),
clean AS (
    SELECT *, delivered >= estimated + INTERVAL 24 HOUR AS late
    FROM parsed
    WHERE order_status = 'delivered' AND delivered IS NOT NULL AND estimated IS NOT NULL
),
known AS (
    SELECT c.*, customer_unique_id AS person
    FROM clean c JOIN shop_customers USING (customer_id) WHERE purchased IS NOT NULL
),
people AS (
    SELECT person, order_id AS first_id, purchased AS since, late FROM known
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY purchased, pos) = 1
),
spent AS (
    SELECT person, late,
           coalesce((SELECT sum(price) FROM known k JOIN order_lines USING (order_id)
                     WHERE k.person = p.person AND k.order_id <> first_id AND purchased <= since + INTERVAL 365 DAY), 0)::DOUBLE AS later
    FROM people p WHERE since + INTERVAL 365 DAY <= (SELECT max(purchased) FROM known)
),
sums AS (
    SELECT count(*) FILTER (late) AS late_people, count(*) FILTER (NOT late) AS other_people,
           avg(later) FILTER (late) AS late_mean, avg(later) FILTER (NOT late) AS other_mean,
           sqrt(var_samp(later) FILTER (late) / count(*) FILTER (late) + var_samp(later) FILTER (NOT late) / count(*) FILTER (NOT late)) AS deviation
    FROM spent
)
SELECT late_people, other_people, late_mean, other_mean, other_mean - late_mean AS loss_per_person,
       other_mean - late_mean - 1.96 * deviation AS loss_low, other_mean - late_mean + 1.96 * deviation AS loss_high,
       (other_mean - late_mean) * late_people AS total_loss
FROM sums
