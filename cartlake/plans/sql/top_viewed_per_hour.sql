SELECT hour, product_id, count(*) AS views FROM timed WHERE event_type = 'view_product' GROUP BY ALL
