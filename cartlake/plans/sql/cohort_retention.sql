SELECT strftime(cohort, '%Y-%m-%d') AS cohort_week, ((week - cohort) // 7)::INT AS weeks_since,
       count(DISTINCT user_id) AS active_users,
       active_users / max(active_users) OVER (PARTITION BY cohort) AS retention,
       coalesce(sum(total) FILTER (event_type = 'compra'), 0)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('week', event_time)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort
      FROM timed
      WHERE user_id IS NOT NULL)
GROUP BY cohort, week
