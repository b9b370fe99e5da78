SELECT 'batch' AS layer, point_time AS bucket_time, arg_max(value, write_seq) AS revenue
FROM batch_week
WHERE measurement = 'revenue_per_hour' AND field = 'revenue'
GROUP BY point_time
UNION ALL
SELECT 'speed', hour::TIMESTAMP, sum(coalesce(total, 0))::DOUBLE
FROM live_week
WHERE event_type = 'compra'
GROUP BY hour
