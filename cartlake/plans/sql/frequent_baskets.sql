WITH pairs AS (
    SELECT a.basket, a.product_id AS low, b.product_id AS high
    FROM baskets AS a JOIN baskets AS b ON a.basket = b.basket AND a.product_id < b.product_id
)
SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size, n AS baskets, n / total AS support
FROM (SELECT members, count(*) AS n, (SELECT count(DISTINCT basket) FROM baskets) AS total
      FROM (SELECT [product_id] AS members FROM baskets
            UNION ALL
            SELECT [low, high] FROM pairs
            UNION ALL
            SELECT [low, high, product_id] FROM pairs JOIN baskets USING (basket) WHERE high < product_id)
      GROUP BY members)
WHERE n >= 3 AND n * 100000 >= total
