SELECT coalesce(event_type, 'unknown') AS event_type, count(*) FILTER (layer = 'batch') AS batch_events,
       count(*) FILTER (layer = 'speed') AS speed_events, count(*) AS total
FROM merged
GROUP BY 1
