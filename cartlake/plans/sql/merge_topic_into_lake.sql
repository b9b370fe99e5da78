SELECT origin, id, timestamp, event_type, user_id, product_id, quantity, total, len(items)::INT AS line_count
FROM (
    SELECT 'lake' AS origin, * FROM lake_events
    UNION ALL BY NAME
    SELECT 'topic' AS origin, * FROM messages
    WHERE id <> '' AND id NOT IN (SELECT id FROM lake_events WHERE id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_time, partition_id, record_offset) = 1
)
