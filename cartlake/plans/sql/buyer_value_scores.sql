SELECT user_id, last_purchase, num_orders, spent::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY num_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS spend_score
FROM (SELECT user_id, max(event_time) AS last_purchase, count(*) AS num_orders, coalesce(sum(total), 0) AS spent
      FROM timed
      WHERE event_type = 'compra' AND user_id IS NOT NULL
      GROUP BY user_id)
