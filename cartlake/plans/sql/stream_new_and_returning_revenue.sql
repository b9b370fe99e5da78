SELECT hour, buyer_kind, count(*) AS num_orders, coalesce(sum(total), 0)::DOUBLE AS revenue
FROM (SELECT hour, total,
             CASE WHEN user_id IS NULL THEN 'anonymous'
                  WHEN EXISTS (SELECT * FROM timed
                               WHERE timed.event_type = 'compra' AND timed.user_id = live.user_id
                                 AND timed.event_time < live.event_time) THEN 'returning'
                  ELSE 'new' END AS buyer_kind
      FROM live
      WHERE event_type = 'compra')
GROUP BY hour, buyer_kind
