SELECT measurement, tag_key, tag_value, field, point_time, value
FROM (SELECT * FROM batch_writes UNION ALL BY NAME SELECT * FROM {{view_points}})
QUALIFY row_number() OVER (PARTITION BY measurement, tag_key, tag_value, field, point_time
                           ORDER BY write_seq DESC NULLS FIRST) = 1
