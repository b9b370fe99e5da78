SELECT 'sales' AS measurement, event_type, product_id, point_time,
       arg_max(quantity, write_seq) AS quantity, arg_max(total, write_seq) AS total
FROM {{_record_writes}}
GROUP BY event_type, product_id, point_time
