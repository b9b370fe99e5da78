SELECT tag_value AS user_id, trunc(arg_max(value, write_seq))::BIGINT AS total_events,
       row_number() OVER (ORDER BY total_events DESC, tag_value NULLS LAST)::INT AS position
FROM (SELECT * FROM batch_week
      WHERE measurement = 'top_users' AND field = 'total_events'
      QUALIFY point_time = max(point_time) OVER ())
GROUP BY tag_value
