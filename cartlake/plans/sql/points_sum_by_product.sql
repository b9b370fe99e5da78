SELECT product_id, sum(total) AS total_sum, sum(quantity) AS quantity_sum FROM speed_week GROUP BY product_id
