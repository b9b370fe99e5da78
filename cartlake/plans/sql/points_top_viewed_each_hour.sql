SELECT bucket_time,
       row_number() OVER (PARTITION BY bucket_time ORDER BY views DESC, product_id NULLS LAST)::INT AS position,
       product_id, views
FROM (SELECT point_time AS bucket_time, tag_value AS product_id, trunc(arg_max(value, write_seq))::BIGINT AS views
      FROM batch_writes
      WHERE measurement = 'top_viewed_per_hour' AND field = 'views'
      GROUP BY ALL)
QUALIFY position <= 20
