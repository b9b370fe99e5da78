-- Times are UTC without a zone. A value that is not JSON in UTF-8 has no document.
WITH documents AS (
    SELECT partition_id, record_offset, make_timestamp(epoch_us(record_time)) AS record_time,
           try_cast(try(decode(value)) AS JSON) AS doc
    FROM topic_records
),
messages AS (
    SELECT partition_id, record_offset, record_time,
           doc ->> '$.id' AS id, doc ->> '$.timestamp' AS timestamp, doc ->> '$.data.event_type' AS event_type,
           if(json_type(doc, '$.data.user_id') LIKE '%BIGINT', try_cast(doc ->> '$.data.user_id' AS BIGINT), NULL)
               AS user_id,
           if(json_type(doc, '$.data.product_id') LIKE '%BIGINT', try_cast(doc ->> '$.data.product_id' AS BIGINT), NULL)
               AS product_id,
           if(json_type(doc, '$.data.quantity') LIKE '%BIGINT', try_cast(doc ->> '$.data.quantity' AS INT), NULL)
               AS quantity,
           if(json_type(doc, '$.data.items') = 'ARRAY', list_transform(json_extract(doc, '$.data.items[*]'), lambda x: {
               product_id: if(json_type(x, 'product_id') LIKE '%BIGINT', try_cast(x ->> 'product_id' AS BIGINT), NULL),
               quantity: if(json_type(x, 'quantity') LIKE '%BIGINT', try_cast(x ->> 'quantity' AS INT), NULL)
           }), NULL) AS items,
           try_cast(doc ->> '$.data.total' AS DECIMAL(18, 2)) AS total
    FROM documents
),
spellings AS (
    SELECT timestamp, regexp_extract(
               timestamp,
               '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d{1,9})?' ||
               '(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?)? *$',
               ['date', 'time', 'fraction', 'sign', 'zone']) AS part
    FROM (SELECT timestamp FROM lake_events UNION SELECT timestamp FROM messages)
),
instants AS (
    SELECT timestamp,
           try_cast(trim(part.date || ' ' || part.time || left(part.fraction, 7)) AS TIMESTAMP)
               - coalesce(try_cast(part.zone || ':00' AS INTERVAL), INTERVAL 0 HOUR) * if(part.sign = '-', -1, 1)
               AS event_time,
           strftime(event_time, '%Y-%m-%d') AS day,
           strftime(event_time, '%Y-%m-%d %H:00:00') AS hour
    FROM spellings
    WHERE part.date >= '0001'
),
lake AS (SELECT * FROM lake_events LEFT JOIN instants USING (timestamp)),
decoded AS (SELECT * FROM messages LEFT JOIN instants USING (timestamp)),
timed AS (SELECT * FROM lake WHERE event_time IS NOT NULL),
live AS (SELECT * FROM decoded WHERE event_time IS NOT NULL),
live_week AS (SELECT * FROM live WHERE event_time >= '2024-01-24' AND event_time < '2024-01-31'),
merged AS (
    SELECT 'batch' AS layer, * FROM timed WHERE event_time < '2024-01-28'
    UNION ALL BY NAME
    SELECT 'speed' AS layer, * FROM live WHERE event_time >= '2024-01-28'
),
batch_writes AS (SELECT * REPLACE (make_timestamp(epoch_us(point_time)) AS point_time) FROM batch_points),
batch_week AS (SELECT * FROM batch_writes WHERE point_time >= '2024-01-24' AND point_time < '2024-01-31'),
speed_writes AS (SELECT * REPLACE (make_timestamp(epoch_us(point_time)) AS point_time) FROM speed_points),
speed_stored AS (
    SELECT * FROM speed_writes
    QUALIFY write_seq = max(write_seq) OVER (PARTITION BY event_type, product_id, point_time)
),
speed_week AS (SELECT * FROM speed_stored WHERE point_time >= '2024-01-24' AND point_time < '2024-01-31'),
baskets AS MATERIALIZED (
    SELECT DISTINCT basket, line.product_id
    FROM (SELECT basket, unnest(items) AS line
          FROM (SELECT row_number() OVER () AS basket, items FROM timed WHERE event_type = 'compra'))
    WHERE line.product_id IS NOT NULL
)
