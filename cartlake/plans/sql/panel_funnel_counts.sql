SELECT tag_value AS stage, trunc(last(value ORDER BY point_time, write_seq))::BIGINT AS count
FROM batch_week
WHERE measurement = 'funnel_counts' AND field = 'count'
GROUP BY tag_value
