SELECT order_status, CAST(count(*) AS BIGINT) AS orders, coalesce(order_status = 'delivered', false) AS counted_as_delivered
FROM shop_orders GROUP BY order_status
