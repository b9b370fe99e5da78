SELECT strftime(point_time, '%Y-%m-%d') AS day, event_type, count(*) AS writes,
       count(*) FILTER (w.write_seq <> s.write_seq) AS overwritten,
       count(*) FILTER (w.quantity <> s.quantity OR w.total <> s.total) AS conflicting,
       coalesce(sum(w.total) FILTER (w.quantity <> s.quantity OR w.total <> s.total), 0) AS lost_total
FROM speed_writes AS w
JOIN speed_stored AS s USING (event_type, product_id, point_time)
GROUP BY ALL
