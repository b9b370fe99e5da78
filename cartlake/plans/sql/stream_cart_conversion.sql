SELECT partition_id, record_offset, user_id, product_id, event_time AS add_time,
       (SELECT min(bought.event_time)
        FROM (SELECT user_id, event_time, unnest(items) AS line FROM live WHERE event_type = 'compra') AS bought
        WHERE bought.user_id = added.user_id AND line.product_id = added.product_id
          AND bought.event_time BETWEEN added.event_time AND added.event_time + INTERVAL 1 HOUR) AS purchase_time
FROM live AS added
WHERE event_type IN ('agregar_carrito', 'modificar_carrito') AND user_id IS NOT NULL AND product_id IS NOT NULL
