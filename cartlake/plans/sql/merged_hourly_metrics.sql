SELECT hour, layer, count(*) AS event_count, count(*) FILTER (event_type = 'compra') AS num_orders,
       coalesce(sum(total) FILTER (event_type = 'compra'), 0)::DOUBLE AS revenue
FROM merged
GROUP BY hour, layer
