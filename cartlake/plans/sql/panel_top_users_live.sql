SELECT user_id, count(*) AS total_events,
       row_number() OVER (ORDER BY total_events DESC, user_id NULLS LAST)::INT AS position
FROM live_week
GROUP BY user_id
QUALIFY position <= 20
