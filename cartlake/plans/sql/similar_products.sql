WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT product_id, user_id FROM timed
          WHERE event_type = 'view_product' AND product_id IS NOT NULL AND user_id IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))
