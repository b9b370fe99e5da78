SELECT day, event_type, count(*) AS row_count, count(*) FILTER (coalesce(id, '') = '') AS no_id,
       count(*) FILTER (id <> '') - count(DISTINCT id) FILTER (id <> '') AS repeated_ids,
       count(*) - count(user_id) AS no_user, count(*) - count(product_id) AS no_product,
       count(*) - count(quantity) AS no_quantity, count(*) - count(total) AS no_total,
       count(*) FILTER (items IS NULL OR len(items) = 0) AS no_lines
FROM lake
GROUP BY day, event_type
