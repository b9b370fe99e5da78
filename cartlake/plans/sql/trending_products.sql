WITH daily AS (
    SELECT day, product_id, count(*) AS n
    FROM timed
    WHERE event_type = 'view_product' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY views - views_day_before DESC, product_id)::INT AS position,
       product_id, views, views_day_before
FROM (SELECT today.day, today.product_id, today.n AS views, coalesce(yesterday.n, 0) AS views_day_before
      FROM daily AS today
      LEFT JOIN daily AS yesterday
          ON yesterday.product_id = today.product_id AND yesterday.day::DATE = today.day::DATE - 1)
WHERE views > views_day_before
QUALIFY position <= 20
