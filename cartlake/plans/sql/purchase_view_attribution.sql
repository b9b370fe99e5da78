SELECT id AS order_id, user_id, line.product_id, event_time AS purchase_time,
       (SELECT max(seen.event_time) FROM timed AS seen
        WHERE seen.event_type = 'view_product' AND seen.user_id = bought.user_id AND seen.product_id = line.product_id
          AND seen.event_time BETWEEN bought.event_time - INTERVAL 7 DAY AND bought.event_time) AS view_time
FROM (SELECT id, user_id, event_time, unnest(items) AS line FROM timed WHERE event_type = 'compra') AS bought
