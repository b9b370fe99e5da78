WITH timed AS (SELECT * FROM live_week)
SELECT coalesce(product_id::VARCHAR, 'none') AS product_id, sum(cents) / 100 AS revenue
FROM {{_revenue_shares}}
GROUP BY 1
ORDER BY sum(cents) DESC, 1
LIMIT 10
