-- Pairs in at least two baskets, with the number of baskets of each product.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS own FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.own AS own_a, b.own AS own_b, count(*) AS together
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY ALL
HAVING together >= 2
