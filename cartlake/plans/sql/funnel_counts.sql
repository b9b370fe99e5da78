SELECT 'views' AS stage, count(*) AS count FROM timed WHERE event_type = 'view_product'
UNION ALL SELECT 'adds', count(*) FROM timed WHERE event_type IN ('agregar_carrito', 'modificar_carrito')
UNION ALL SELECT 'buys', count(*) FROM timed WHERE event_type = 'compra'
