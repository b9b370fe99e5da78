-- The three top lists of the table "timed".
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY score DESC, member_id NULLS LAST)::INT AS position,
       member_id, score::BIGINT AS score
FROM (
    SELECT 'top_users' AS list_name, user_id AS member_id, count(*) AS score FROM timed GROUP BY 2
    UNION ALL
    SELECT 'top_viewed_products', product_id, count(*) FROM timed WHERE event_type = 'view_product' GROUP BY 2
    UNION ALL
    SELECT 'top_products_by_qty', product_id, sum(coalesce(quantity, 0)) FROM {{order_lines}} GROUP BY 2
)
QUALIFY position <= 20
