SELECT hour, sum(total)::DOUBLE AS revenue_hora, count(*) AS num_orders
FROM timed
WHERE event_type = 'compra'
GROUP BY hour
