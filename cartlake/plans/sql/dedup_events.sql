SELECT id, event_time, event_type, user_id, product_id, quantity, total, len(items)::INT AS line_count,
       if(id <> '', count(*) OVER (PARTITION BY id), 1) AS copies
FROM lake
QUALIFY coalesce(id, '') = '' OR 1 = row_number() OVER (
    PARTITION BY id ORDER BY event_time, event_type, user_id, product_id, quantity, total, line_count)
