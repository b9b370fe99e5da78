SELECT date_trunc('hour', point_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_stop,
       sum(total) AS total_sum, sum(quantity) AS quantity_sum, count(*) AS points
FROM speed_week
GROUP BY window_start
