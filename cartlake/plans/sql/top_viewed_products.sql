SELECT product_id, count(*) AS views
FROM timed
WHERE event_type = 'view_product'
GROUP BY product_id
ORDER BY views DESC, product_id NULLS LAST
LIMIT 20
