SELECT 'batch' AS layer, point_time AS bucket_time, trunc(arg_max(value, write_seq))::BIGINT AS event_count
FROM batch_week
WHERE measurement = 'events_per_hour' AND field = 'event_count'
GROUP BY point_time
UNION ALL
SELECT 'speed', hour::TIMESTAMP, count(*) FROM live_week GROUP BY hour
