WITH pauses AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS ends
    FROM timed
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'compra') AS num_orders,
       coalesce(sum(total) FILTER (event_type = 'compra'), 0)::DOUBLE AS revenue
FROM (SELECT *, count(*) FILTER (ends) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM pauses)
GROUP BY user_id, session
