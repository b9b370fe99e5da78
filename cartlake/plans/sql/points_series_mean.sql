SELECT event_type, product_id, avg(total) AS mean_total, avg(quantity) AS mean_quantity FROM speed_week GROUP BY ALL
