SELECT event_type, count(*) AS points FROM speed_week GROUP BY event_type
