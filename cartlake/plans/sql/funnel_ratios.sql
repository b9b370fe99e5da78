SELECT ratio, if(earlier.count = 0, 0, later.count / earlier.count) AS value
FROM (VALUES ('view_to_add', 'views', 'adds'), ('add_to_buy', 'adds', 'buys'), ('view_to_buy', 'views', 'buys'))
    AS ratios(ratio, source, target)
JOIN {{funnel_counts}} AS earlier ON earlier.stage = source
JOIN {{funnel_counts}} AS later ON later.stage = target
