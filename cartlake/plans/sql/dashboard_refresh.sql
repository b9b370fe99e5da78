SELECT * FROM (
    SELECT 'panel_revenue_per_hour', layer, bucket_time, NULL, revenue FROM {{panel_revenue_per_hour}}
    UNION ALL
    SELECT 'panel_revenue_per_day', 'batch', bucket_time, NULL, revenue FROM {{panel_revenue_per_day}}
    UNION ALL
    SELECT 'panel_events_per_hour', layer, bucket_time, NULL, event_count FROM {{panel_events_per_hour}}
    UNION ALL
    SELECT 'panel_events_by_type', layer, NULL, event_type, total FROM {{panel_events_by_type}}
    UNION ALL
    SELECT 'panel_top_products_by_revenue', 'speed', NULL, product_id, revenue FROM {{panel_top_products_by_revenue}}
    UNION ALL
    SELECT 'panel_top_products_by_qty', 'batch', NULL, product_id, total_qty FROM {{panel_top_products_by_qty}}
    UNION ALL
    SELECT 'panel_funnel_counts', 'batch', NULL, stage, count FROM {{panel_funnel_counts}}
    UNION ALL
    SELECT 'panel_funnel_ratios', 'batch', NULL, ratio, value FROM {{panel_funnel_ratios}}
    UNION ALL
    SELECT 'panel_aov', layer, NULL, NULL, avg_order_value FROM {{panel_aov}}
    UNION ALL
    SELECT 'panel_top_users_batch', 'batch', NULL, user_id, total_events FROM {{panel_top_users_batch}}
    UNION ALL
    SELECT 'panel_top_users_live', 'speed', NULL, user_id::VARCHAR, total_events FROM {{panel_top_users_live}}
) AS panels(panel, layer, bucket_time, member, value)
