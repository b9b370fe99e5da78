SELECT point_time AS bucket_time, arg_max(value, write_seq) AS revenue
FROM batch_week
WHERE measurement = 'revenue_per_day' AND field = 'revenue'
GROUP BY point_time
