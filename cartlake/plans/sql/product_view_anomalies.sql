SELECT product_id, hour, views, list_avg(baseline) AS baseline_mean, list_stddev_pop(baseline) AS baseline_sd,
       if(list_min(baseline) = list_max(baseline), NULL, (views - baseline_mean) / baseline_sd) AS z_score
FROM (SELECT product_id, hour, count(*) AS views,
             list_resize(coalesce(list(count(*)) OVER week_before, []), 168, 0) AS baseline
      FROM timed
      WHERE event_type = 'view_product' AND product_id IS NOT NULL
      GROUP BY product_id, hour
      WINDOW week_before AS (PARTITION BY product_id ORDER BY hour::TIMESTAMP
                             RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
