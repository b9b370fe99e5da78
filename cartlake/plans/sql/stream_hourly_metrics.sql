SELECT hour, count(*) AS event_count, coalesce(sum(total) FILTER (event_type = 'compra'), 0)::DOUBLE AS revenue,
       count(*) FILTER (event_type = 'compra') AS num_orders
FROM live
GROUP BY hour
