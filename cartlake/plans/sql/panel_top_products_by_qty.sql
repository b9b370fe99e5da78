SELECT tag_value AS product_id, arg_max(value, write_seq) AS total_qty
FROM (SELECT * FROM batch_week
      WHERE measurement = 'top_products_by_qty' AND field = 'total_qty'
      QUALIFY point_time = max(point_time) OVER ())
GROUP BY tag_value
