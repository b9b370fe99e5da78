SELECT product_id, sum(quantity)::BIGINT AS total_qty
FROM {{order_lines}}
GROUP BY product_id
ORDER BY total_qty DESC NULLS LAST, product_id NULLS LAST
LIMIT 20
