SELECT user_id, total_events, row_number() OVER ranking AS position,
       sum(total_events) OVER ranking / sum(total_events) OVER () AS cumulative_share
FROM (SELECT user_id, count(*) AS total_events FROM timed GROUP BY user_id)
WINDOW ranking AS (ORDER BY total_events DESC, user_id NULLS LAST)
