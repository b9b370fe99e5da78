SELECT event_type, product_id, point_time,
       last(quantity ORDER BY phase, write_seq) AS quantity, last(total ORDER BY phase, write_seq) AS total,
       count(*) AS writes
FROM (SELECT 1 AS phase, * FROM speed_writes UNION ALL BY NAME SELECT 2 AS phase, * FROM {{_record_writes}})
GROUP BY event_type, product_id, point_time
