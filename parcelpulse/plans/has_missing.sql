WITH null_counts AS (
    SELECT 'shop_orders' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_orders) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'order_reviews' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM order_reviews) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'order_lines' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM order_lines) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'shop_products' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_products) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'shop_customers' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_customers) ON COLUMNS(*) INTO NAME column_name VALUE n)
)
SELECT table_name, coalesce(sum(n) > 0, false) AS any_missing FROM null_counts GROUP BY table_name
