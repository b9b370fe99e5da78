-- The carts of the table "timed": every line replays its own events and its user's purchases, one by one.
WITH steps AS (
    SELECT user_id, product_id, event_time, greatest(coalesce(quantity, 0), 0)::BIGINT AS amount,
           list_position(['agregar_carrito', 'modificar_carrito', 'eliminar_carrito', 'compra'], event_type) AS turn
    FROM timed
    WHERE user_id IS NOT NULL AND turn IS NOT NULL
),
lines AS (SELECT DISTINCT user_id, product_id FROM steps WHERE turn < 4 AND product_id IS NOT NULL)
SELECT lines.user_id, lines.product_id,
       list_reduce(list([turn, amount] ORDER BY event_time, turn, amount),
                   lambda held, step: [0, CASE step[1] WHEN 1 THEN held[2] + step[2] WHEN 2 THEN step[2] ELSE 0 END],
                   [0, 0]::BIGINT[])[2] AS quantity,
       max(event_time) FILTER (turn <= 2) AS last_changed
FROM lines
JOIN steps ON steps.user_id = lines.user_id AND (turn = 4 OR steps.product_id = lines.product_id)
GROUP BY lines.user_id, lines.product_id
