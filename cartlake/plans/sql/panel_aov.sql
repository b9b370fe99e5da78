SELECT 'batch' AS layer, last(value ORDER BY point_time, write_seq) AS avg_order_value
FROM batch_week
WHERE measurement = 'aov' AND field = 'avg_order_value'
UNION ALL
SELECT 'speed', avg(total) FROM live_week WHERE event_type = 'compra'
