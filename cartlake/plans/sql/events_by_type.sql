SELECT event_type, count(*) AS total_eventos FROM timed GROUP BY event_type
