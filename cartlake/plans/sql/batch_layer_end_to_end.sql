WITH timed AS (SELECT * FROM live)
SELECT measurement, tag_key, tag_value, field,
       coalesce(bucket_time, TIMESTAMP '2024-01-30 23:59:59') AS point_time, value
FROM {{_view_points}}
