SELECT user_id, max(event_time) AS last_seen,
       last(event_type ORDER BY event_time, event_type) FILTER (event_type IS NOT NULL) AS last_event_type,
       last(product_id ORDER BY event_time, product_id) FILTER (product_id IS NOT NULL) AS last_product_id,
       last(quantity ORDER BY event_time, quantity) FILTER (quantity IS NOT NULL) AS last_quantity,
       last(total ORDER BY event_time, total) FILTER (total IS NOT NULL) AS last_total
FROM timed
WHERE user_id IS NOT NULL
GROUP BY user_id
