SELECT count(*) FILTER (event_type = 'view_product') AS views,
       count(*) FILTER (event_type IN ('agregar_carrito', 'modificar_carrito')) AS adds,
       count(*) FILTER (event_type = 'compra') AS buys,
       if(views = 0, 0, adds / views) AS view_to_add,
       if(adds = 0, 0, buys / adds) AS add_to_buy,
       if(views = 0, 0, buys / views) AS view_to_buy,
       avg(total) FILTER (event_type = 'compra') AS avg_order_value,
       avg(len(items)) FILTER (event_type = 'compra') AS avg_items_per_order
FROM merged
