SELECT day, count(*) AS eventos_por_dia FROM timed GROUP BY day
