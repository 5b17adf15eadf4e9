SELECT request_id, customer_id, row_number() OVER history AS request_no,
       lag(request_id) OVER history AS previous_request_id,
       (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER history)) // 60000000
         AS gap_minutes,
       coalesce(sum(amount) FILTER (status <> 'annullata') OVER history, 0)::DECIMAL(28, 2)
         AS running_revenue
FROM fact_requests
WINDOW history AS (PARTITION BY customer_id ORDER BY requested_at, request_id)
