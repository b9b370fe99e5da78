WITH timed AS (SELECT * FROM merged)
SELECT * FROM {{_top_lists}}
