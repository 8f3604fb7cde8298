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
    SELECT order_id, review_comment_message AS message FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews) r
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1
),
worded AS (
    SELECT late_delivery = 'Late' AS late, list_distinct(regexp_extract_all(lower(message), '[\p{L}\p{M}]+')) AS words
    FROM clean JOIN first_review USING (order_id)
    WHERE len(regexp_extract_all(message, '[\p{L}\p{M}]+')) > 0
),
totals AS (SELECT count(*) FILTER (late) AS late_all, count(*) FILTER (NOT late) AS other_all FROM worded),
counts AS (
    SELECT word, count(*) FILTER (late) AS late_reviews, count(*) FILTER (NOT late) AS other_reviews
    FROM (SELECT late, unnest(words) AS word FROM worded) GROUP BY word
)
SELECT word, late_reviews, other_reviews, late_reviews / nullif(late_all, 0) AS late_share,
       other_reviews / nullif(other_all, 0) AS other_share,
       late_reviews / nullif(late_all, 0) / nullif(other_reviews / nullif(other_all, 0), 0) AS ratio
FROM counts, totals
