SELECT avg(len(items)) AS avg_items_per_order FROM timed WHERE event_type = 'compra'
