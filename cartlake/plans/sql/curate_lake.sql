SELECT if(event_time IS NULL, 'quarantine', 'curated') AS destination,
       id, timestamp, event_type, user_id, event_time, day, hour
FROM lake
