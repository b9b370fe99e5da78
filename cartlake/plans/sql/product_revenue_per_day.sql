SELECT day, product_id, sum(units)::BIGINT AS units, (sum(cents)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS revenue
FROM {{_revenue_shares}}
GROUP BY day, product_id
