SELECT 'batch' AS layer, tag_value AS event_type, trunc(last(value ORDER BY point_time, write_seq))::BIGINT AS total
FROM batch_week
WHERE measurement = 'events_by_type' AND field = 'total'
GROUP BY tag_value
UNION ALL
SELECT 'speed', coalesce(event_type, 'unknown'), count(*) FROM live_week GROUP BY 2
