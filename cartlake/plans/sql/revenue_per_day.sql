SELECT day, sum(total)::DOUBLE AS revenue_dia, count(*) AS num_orders
FROM timed
WHERE event_type = 'compra'
GROUP BY day
