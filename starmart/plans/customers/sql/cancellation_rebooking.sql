WITH served AS (
  SELECT * FROM fact_requests WHERE status <> 'annullata'
  QUALIFY row_number() OVER (PARTITION BY customer_id, requested_at ORDER BY request_id) = 1
)
SELECT c.request_id, c.customer_id, s.request_id AS next_request_id,
       (epoch_us(s.requested_at) - epoch_us(c.requested_at)) // 60000000 AS wait_minutes,
       s.operator_id = c.operator_id AS same_operator
FROM (SELECT * FROM fact_requests WHERE status = 'annullata') AS c
ASOF LEFT JOIN served AS s ON c.customer_id = s.customer_id AND c.requested_at < s.requested_at
