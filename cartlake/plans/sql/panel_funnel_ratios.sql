SELECT tag_value AS ratio, last(value ORDER BY point_time, write_seq) AS value
FROM batch_week
WHERE measurement = 'funnel_ratios' AND field = 'value'
GROUP BY tag_value
