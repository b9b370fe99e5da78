WITH viewed AS (
    SELECT day, user_id, min(event_time) AS since
    FROM timed
    WHERE event_type = 'view_product' AND user_id IS NOT NULL
    GROUP BY ALL
),
added AS (
    SELECT day, user_id, min(event_time) AS since
    FROM timed JOIN viewed USING (day, user_id)
    WHERE event_type IN ('agregar_carrito', 'modificar_carrito') AND event_time >= viewed.since
    GROUP BY ALL
),
bought AS (
    SELECT day, user_id, min(event_time) AS since
    FROM timed JOIN added USING (day, user_id)
    WHERE event_type = 'compra' AND event_time >= added.since
    GROUP BY ALL
)
SELECT day, count(*) AS viewers, count(added.since) AS adders, count(bought.since) AS buyers,
       buyers / viewers AS view_to_buy
FROM viewed LEFT JOIN added USING (day, user_id) LEFT JOIN bought USING (day, user_id)
GROUP BY day
