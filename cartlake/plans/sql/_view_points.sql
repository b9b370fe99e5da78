-- The views of the table "timed" as points; a snapshot has no bucket_time.
SELECT view_name AS measurement,
       CASE WHEN view_name = 'events_by_type' THEN 'event_type'
            WHEN view_name = 'top_users' THEN 'user_id'
            WHEN view_name LIKE 'top%' THEN 'product_id'
            WHEN view_name = 'funnel_counts' THEN 'stage'
            WHEN view_name = 'funnel_ratios' THEN 'ratio' END AS tag_key,
       coalesce(member, CASE WHEN view_name = 'events_by_type' THEN 'unknown'
                             WHEN view_name LIKE 'top%' THEN 'none' END) AS tag_value,
       CASE WHEN view_name = 'events_by_type' THEN 'total'
            WHEN view_name = 'top_users' THEN 'total_events'
            WHEN measure LIKE 'eventos%' THEN 'event_count'
            WHEN measure LIKE 'revenue%' THEN 'revenue'
            WHEN measure = 'avg_items_per_order' THEN 'avg_items'
            ELSE measure END AS field,
       bucket::TIMESTAMP AS bucket_time,
       sum(value) AS value
FROM {{refresh_batch_views}}
WHERE value IS NOT NULL
GROUP BY ALL
