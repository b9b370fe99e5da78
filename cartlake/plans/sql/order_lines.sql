SELECT id AS order_id, day, hour, user_id, total AS order_total, line.product_id, line.quantity
FROM (SELECT id, day, hour, user_id, total, unnest(items) AS line FROM timed WHERE event_type = 'compra')
