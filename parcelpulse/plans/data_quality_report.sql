WITH cols AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS column_position, data_type
    FROM information_schema.columns WHERE table_name IN ('shop_orders', 'order_reviews', 'order_lines', 'shop_products', 'shop_customers')
),
null_counts AS (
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
),
ranked AS (
    SELECT n.table_name, n.column_name, n.n AS n_missing,
           CAST(row_number() OVER (PARTITION BY n.table_name ORDER BY n.n DESC, c.column_position) AS INTEGER) AS rank
    FROM null_counts n JOIN cols c USING (table_name, column_name)
)
SELECT table_name, rank, column_name, n_missing FROM ranked WHERE rank <= 10
