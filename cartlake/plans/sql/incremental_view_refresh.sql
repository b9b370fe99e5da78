SELECT hour, count(*) AS eventos_por_hora, count(*) FILTER (event_type = 'compra') AS num_orders,
       (sum(total) FILTER (event_type = 'compra'))::DOUBLE AS revenue_hora, count(record_time) AS new_events
FROM (SELECT * FROM timed UNION ALL BY NAME SELECT * FROM live WHERE record_time >= '2024-01-28 02:40:00')
GROUP BY hour
