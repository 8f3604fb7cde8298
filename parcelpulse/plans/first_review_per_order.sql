WITH first_review AS (
    SELECT order_id, review_id, review_score, review_creation_date
    FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews) r
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1
)
SELECT order_id, review_id, review_score, review_creation_date FROM first_review
