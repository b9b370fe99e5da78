SELECT measurement, tag_key, tag_value, field,
       coalesce(bucket_time, TIMESTAMP '2024-01-28 03:00:00') AS point_time, value
FROM {{_view_points}}
