SELECT 'debug' AS sink, event_type, count(*) AS row_count, sum(total)::DOUBLE AS total_sum FROM messages GROUP BY 2
UNION ALL
SELECT 'points', coalesce(event_type, 'unknown'), count(*), sum(coalesce(total, 0))::DOUBLE FROM messages GROUP BY 2
