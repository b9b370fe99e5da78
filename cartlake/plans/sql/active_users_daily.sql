SELECT day, count(DISTINCT user_id) AS active_users,
       (SELECT count(DISTINCT user_id) FROM timed WHERE known.day::DATE - timed.day::DATE BETWEEN 0 AND 6)
           AS active_users_7d,
       count(DISTINCT user_id) FILTER (day = first_day) AS new_users,
       count(DISTINCT user_id) FILTER (event_type = 'compra') AS buyers
FROM (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM timed WHERE user_id IS NOT NULL) AS known
GROUP BY day
