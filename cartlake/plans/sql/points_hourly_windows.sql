SELECT event_type, product_id,
       greatest(date_trunc('hour', point_time), TIMESTAMP '2024-01-23 18:20:00') AS window_start,
       least(date_trunc('hour', point_time) + INTERVAL 1 HOUR, TIMESTAMP '2024-01-30 18:20:00') AS window_stop,
       sum(total) AS total_sum, sum(quantity) AS quantity_sum, count(*) AS points
FROM speed_stored
WHERE point_time >= '2024-01-23 18:20:00' AND point_time < '2024-01-30 18:20:00'
GROUP BY ALL
