SELECT window_start, product_id, count(*) FILTER (event_type = 'view_product') AS views,
       count(*) FILTER (event_type <> 'view_product') AS adds
FROM (SELECT event_type, product_id,
             time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM live
      WHERE product_id IS NOT NULL AND event_type IN ('view_product', 'agregar_carrito', 'modificar_carrito'))
GROUP BY window_start, product_id
