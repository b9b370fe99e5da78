WITH timed AS (SELECT * FROM live)
SELECT * FROM {{_top_lists}}
