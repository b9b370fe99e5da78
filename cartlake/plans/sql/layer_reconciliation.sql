SELECT hour, count(*) FILTER (in_lake AND NOT in_topic) AS lake_only,
       count(*) FILTER (in_topic AND NOT in_lake) AS topic_only, count(*) FILTER (in_lake AND in_topic) AS in_both,
       count(*) FILTER (in_lake AND in_topic AND variants > 1) AS differing
FROM (SELECT min(hour) AS hour, bool_or(record_time IS NULL) AS in_lake, bool_or(record_time IS NOT NULL) AS in_topic,
             count(DISTINCT (event_time, event_type, user_id, total)) AS variants
      FROM (SELECT * FROM timed UNION ALL BY NAME SELECT * FROM live)
      WHERE id <> ''
      GROUP BY id)
GROUP BY hour
