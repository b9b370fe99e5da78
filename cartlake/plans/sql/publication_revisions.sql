-- Sets each bucket as it stood after its first publication beside how it stands now.
WITH writes AS (
    SELECT * REPLACE (make_timestamp(epoch_us(point_time)) AS point_time,
                      make_timestamp(epoch_us(published_at)) AS published_at),
           {key: tag_key, value: tag_value} AS tag
    FROM publication_writes
),
at_first AS (
    SELECT measurement, field, point_time, tag, published_at, last(value ORDER BY write_seq) AS first_value
    FROM (SELECT * FROM writes QUALIFY published_at = min(published_at) OVER (PARTITION BY measurement, field, point_time))
    GROUP BY ALL
),
at_present AS (
    SELECT measurement, field, point_time, tag, last(value ORDER BY published_at, write_seq) AS current_value
    FROM writes
    GROUP BY ALL
)
SELECT measurement, field, point_time, min(published_at) AS first_published, count(*) AS points,
       count(*) - count(first_value) AS added_points, count(*) FILTER (first_value <> current_value) AS revised_points,
       sum(first_value) AS first_sum, sum(current_value) AS current_sum
FROM at_present LEFT JOIN at_first USING (measurement, field, point_time, tag)
GROUP BY ALL
