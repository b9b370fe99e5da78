WITH live_week AS (
    SELECT * FROM (SELECT * FROM timed UNION ALL BY NAME SELECT * FROM live WHERE record_time >= '2024-01-28 02:40:00')
    WHERE event_time >= '2024-01-24' AND event_time < '2024-01-31'
)
SELECT panel, bucket_time, member, value FROM {{dashboard_refresh}} WHERE layer = 'speed'
