SELECT product_id, count(*) FILTER (event_type = 'view_product') AS views,
       count(*) FILTER (event_type IN ('agregar_carrito', 'modificar_carrito')) AS adds,
       count(*) FILTER (event_type = 'eliminar_carrito') AS removals,
       count(*) FILTER (event_type = 'compra') AS buys,
       if(views = 0, 0, adds / views) AS view_to_add,
       if(adds = 0, 0, buys / adds) AS add_to_buy,
       if(views = 0, 0, buys / views) AS view_to_buy
FROM (SELECT event_type, product_id FROM timed WHERE event_type <> 'compra' AND product_id IS NOT NULL
      UNION ALL
      SELECT 'compra', product_id FROM baskets)
GROUP BY product_id
HAVING views + adds + removals + buys > 0
