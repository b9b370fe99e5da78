SELECT hour, count(*) AS eventos_por_hora FROM timed GROUP BY hour
