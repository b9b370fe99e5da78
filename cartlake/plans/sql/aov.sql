SELECT avg(total) AS avg_order_value FROM timed WHERE event_type = 'compra'
