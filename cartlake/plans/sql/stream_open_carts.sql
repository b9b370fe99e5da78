WITH timed AS (SELECT * FROM live)
SELECT * FROM {{_carts}} WHERE quantity > 0
