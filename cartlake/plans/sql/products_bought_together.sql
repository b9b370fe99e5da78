SELECT product_a, product_b, together, together / own_a AS confidence_a_to_b, together / own_b AS confidence_b_to_a,
       together * (SELECT count(DISTINCT basket) FROM baskets) / (own_a * own_b) AS lift
FROM {{_basket_pairs}}
