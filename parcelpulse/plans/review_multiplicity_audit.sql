WITH r AS (SELECT *, row_number() OVER () AS pos FROM order_reviews),
per_order AS (
    SELECT order_id, count(*) AS review_rows, count(review_score) AS scored,
           arg_min(review_score IS NULL, pos) AS first_null
    FROM r GROUP BY order_id
)
SELECT CAST(review_rows AS BIGINT) AS review_rows, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE first_null) AS BIGINT) AS first_score_null,
       CAST(count(*) FILTER (WHERE first_null AND scored > 0) AS BIGINT) AS later_score_only
FROM per_order GROUP BY review_rows
