WITH live_week AS (SELECT * FROM timed WHERE event_time >= '2024-01-24' AND event_time < '2024-01-31'),
batch_week AS MATERIALIZED (
    SELECT 0 AS write_seq, * FROM {{view_points}} WHERE point_time >= '2024-01-24' AND point_time < '2024-01-31'
)
SELECT * FROM {{dashboard_refresh}}
