SELECT partition_id, strftime(record_time, '%Y-%m-%d %H:00:00') AS hour, count(*) AS records,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) - count(event_time) AS untimed,
       count(*) FILTER (event_time < previous_time) AS out_of_order
FROM (SELECT partition_id, record_time, event_time, record_offset - lag(record_offset) OVER in_order - 1 AS skipped,
             lag(event_time IGNORE NULLS) OVER in_order AS previous_time
      FROM decoded
      WINDOW in_order AS (PARTITION BY partition_id ORDER BY record_offset))
GROUP BY ALL
