SELECT hour,
       CASE WHEN delay < -60e6 THEN 'ahead' WHEN delay <= 60e6 THEN 'on_time' WHEN delay <= 3600e6 THEN 'minutes'
            WHEN delay <= 86400e6 THEN 'hours' ELSE 'days' END AS lateness,
       count(*) AS event_count, coalesce(sum(total) FILTER (event_type = 'compra'), 0)::DOUBLE AS revenue,
       max(delay) AS max_delay_us
FROM (SELECT *, epoch_us(record_time) - epoch_us(event_time) AS delay FROM live)
GROUP BY hour, lateness
