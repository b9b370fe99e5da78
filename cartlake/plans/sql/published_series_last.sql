SELECT measurement, tag_key, tag_value, field, point_time, value,
       point_time < max(point_time) OVER (PARTITION BY measurement, field) AS is_stale
FROM batch_week
QUALIFY row_number() OVER (PARTITION BY measurement, tag_key, tag_value, field
                           ORDER BY point_time DESC, write_seq DESC) = 1
