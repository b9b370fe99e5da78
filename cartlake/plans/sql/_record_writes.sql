-- The write that each record of the topic makes to the speed store, numbered in order.
SELECT coalesce(event_type, 'unknown') AS event_type, coalesce(product_id::VARCHAR, 'none') AS product_id,
       coalesce(event_time, TIMESTAMP '2024-01-31') AS point_time,
       coalesce(quantity, 0)::DOUBLE AS quantity, coalesce(total, 0)::DOUBLE AS total,
       row_number() OVER (ORDER BY record_time, partition_id, record_offset) AS write_seq
FROM decoded
