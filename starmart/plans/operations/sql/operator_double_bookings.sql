WITH jobs AS ($jobs)
SELECT a.request_id AS first_request_id, b.request_id AS second_request_id, a.operator_id,
       (epoch_us(least(a.ends, b.ends)) - epoch_us(b.starts)) // 60000000 AS overlap_minutes
FROM jobs AS a
JOIN jobs AS b ON a.operator_id = b.operator_id AND b.starts >= a.starts AND b.starts < a.ends
WHERE a.starts < b.starts OR a.request_id < b.request_id
