WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS source, unnest([product_b, product_a]) AS target
    FROM {{_basket_pairs}}
    WHERE together * 10 >= own_a AND together * 10 >= own_b
),
reached(product_id, relative) AS (
    SELECT DISTINCT product_id, product_id FROM baskets
    UNION
    SELECT product_id, target FROM reached JOIN links ON source = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY product_id
