SELECT * FROM (
    SELECT 'events_by_type', NULL, event_type, 'total_eventos', total_eventos FROM {{events_by_type}}
    UNION ALL
    SELECT 'events_per_day', day, NULL, 'eventos_por_dia', eventos_por_dia FROM {{events_per_day}}
    UNION ALL
    SELECT 'events_per_hour', hour, NULL, 'eventos_por_hora', eventos_por_hora FROM {{events_per_hour}}
    UNION ALL
    SELECT 'top_viewed_products', NULL, product_id::VARCHAR, 'views', views FROM {{top_viewed_products}}
    UNION ALL
    SELECT 'top_viewed_per_hour', hour, product_id::VARCHAR, 'views', views FROM {{top_viewed_per_hour}}
    UNION ALL
    SELECT 'top_products_by_qty', NULL, product_id::VARCHAR, 'total_qty', total_qty FROM {{top_products_by_qty}}
    UNION ALL
    SELECT 'revenue_per_day', day, NULL, 'revenue_dia', revenue_dia FROM {{revenue_per_day}}
    UNION ALL
    SELECT 'revenue_per_day', day, NULL, 'num_orders', num_orders FROM {{revenue_per_day}}
    UNION ALL
    SELECT 'revenue_per_hour', hour, NULL, 'revenue_hora', revenue_hora FROM {{revenue_per_hour}}
    UNION ALL
    SELECT 'revenue_per_hour', hour, NULL, 'num_orders', num_orders FROM {{revenue_per_hour}}
    UNION ALL
    SELECT 'aov', NULL, NULL, 'avg_order_value', avg_order_value FROM {{aov}}
    UNION ALL
    SELECT 'avg_items_per_order', NULL, NULL, 'avg_items_per_order', avg_items_per_order FROM {{avg_items_per_order}}
    UNION ALL
    SELECT 'top_users', NULL, user_id::VARCHAR, 'total_eventos', total_eventos FROM {{top_users}}
    UNION ALL
    SELECT 'funnel_counts', NULL, stage, 'count', count FROM {{funnel_counts}}
    UNION ALL
    SELECT 'funnel_ratios', NULL, ratio, 'value', value FROM {{funnel_ratios}}
) AS stored(view_name, bucket, member, measure, value)
