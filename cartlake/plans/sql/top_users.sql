SELECT user_id, count(*) AS total_eventos
FROM timed
GROUP BY user_id
ORDER BY total_eventos DESC, user_id NULLS LAST
LIMIT 20
