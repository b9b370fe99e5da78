SELECT partition_id, record_offset, CASE
    WHEN id IS NULL AND timestamp IS NULL AND event_type IS NULL AND user_id IS NULL AND product_id IS NULL
         AND quantity IS NULL AND items IS NULL AND total IS NULL THEN 'malformed'
    WHEN coalesce(id, '') = '' THEN 'no_id'
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN coalesce(event_type, '')
         NOT IN ('view_product', 'agregar_carrito', 'modificar_carrito', 'eliminar_carrito', 'compra')
        THEN 'unknown_type'
    WHEN user_id IS NULL THEN 'no_user'
    WHEN event_type <> 'compra' AND product_id IS NULL THEN 'no_product'
    WHEN event_type IN ('agregar_carrito', 'modificar_carrito') AND coalesce(quantity, 0) < 1 THEN 'bad_quantity'
    WHEN event_type = 'compra' AND (coalesce(len(items), 0) = 0 OR 0 < len(list_filter(
         items, lambda line: line.product_id IS NULL OR coalesce(line.quantity, 0) < 1))) THEN 'bad_items'
    WHEN event_type = 'compra' AND coalesce(total, 0) <= 0 THEN 'bad_total'
    ELSE 'ok' END AS verdict
FROM decoded
