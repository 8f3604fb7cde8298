WITH cols AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS column_position, data_type
    FROM information_schema.columns WHERE table_name IN ('shop_orders', 'shop_customers', 'order_lines', 'order_reviews', 'shop_products', 'category_names')
),
row_counts AS (
    SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM shop_orders
    UNION ALL
    SELECT 'shop_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM shop_customers
    UNION ALL
    SELECT 'order_lines' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_lines
    UNION ALL
    SELECT 'order_reviews' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_reviews
    UNION ALL
    SELECT 'shop_products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM shop_products
    UNION ALL
    SELECT 'category_names' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM category_names
),
null_counts AS (
    SELECT 'shop_orders' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_orders) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'shop_customers' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_customers) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'order_lines' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM order_lines) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'order_reviews' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM order_reviews) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'shop_products' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_products) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'category_names' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM category_names) ON COLUMNS(*) INTO NAME column_name VALUE n)
),
distinct_counts AS (
    SELECT 'shop_orders' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM shop_orders) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'shop_customers' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM shop_customers) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'order_lines' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM order_lines) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'order_reviews' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM order_reviews) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'shop_products' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM shop_products) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'category_names' AS table_name, column_name, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM category_names) ON COLUMNS(*) INTO NAME column_name VALUE n)
)
SELECT c.table_name, c.column_position, c.column_name,
       CASE c.data_type
           WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
           WHEN 'SMALLINT' THEN 'smallint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(c.data_type) END AS data_type,
       r.row_count, n.n AS null_count, d.n AS distinct_count
FROM cols c
JOIN row_counts r USING (table_name)
JOIN null_counts n USING (table_name, column_name)
JOIN distinct_counts d USING (table_name, column_name)
