SELECT * FROM {{_carts}} WHERE quantity > 0 AND last_changed < '2024-01-27'
