-- The totals of the table "timed", shared among the lines of their orders.
WITH orders AS MATERIALIZED (
    SELECT row_number() OVER () AS number, day, (coalesce(total, 0)::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
           list_filter(items, lambda line: line.quantity > 0) AS lines
    FROM timed
    WHERE event_type = 'compra'
),
due AS (
    SELECT number, day, place, line,
           cents * sum(line.quantity) OVER (PARTITION BY number ORDER BY place)
               // sum(line.quantity) OVER (PARTITION BY number) AS so_far
    FROM (SELECT number, day, cents, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM orders)
)
SELECT day, line.product_id, line.quantity AS units,
       so_far - lag(so_far, 1, 0) OVER (PARTITION BY number ORDER BY place) AS cents
FROM due
UNION ALL
SELECT day, NULL, 0, cents FROM orders WHERE coalesce(len(lines), 0) = 0
