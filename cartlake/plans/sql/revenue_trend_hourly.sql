SELECT strftime(start, '%Y-%m-%d %H:00:00') AS hour, amount::DOUBLE AS revenue,
       sum(amount) OVER (PARTITION BY start::DATE ORDER BY start)::DOUBLE AS revenue_day_so_far,
       sum(amount) OVER (ORDER BY start RANGE INTERVAL 23 HOUR PRECEDING)::DOUBLE AS revenue_24h,
       coalesce(sum(amount) OVER week_before, 0)::DOUBLE AS revenue_week_before
FROM (SELECT start, sum(amount) AS amount
      FROM (SELECT hour::TIMESTAMP AS start, total AS amount FROM timed WHERE event_type = 'compra'
            UNION ALL
            SELECT day::TIMESTAMP + to_hours(unnest(range(24))), 0 FROM (SELECT DISTINCT day FROM timed))
      GROUP BY start)
WINDOW week_before AS (ORDER BY start RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING)
