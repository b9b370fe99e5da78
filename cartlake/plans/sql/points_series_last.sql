SELECT event_type, product_id, point_time, quantity, total
FROM speed_week
QUALIFY point_time = max(point_time) OVER (PARTITION BY event_type, product_id)
