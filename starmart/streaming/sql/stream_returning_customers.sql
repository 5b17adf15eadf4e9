SELECT customer_id,
       lag(request_id) OVER history AS first_request_id, lag(requested_at) OVER history AS first_at,
       request_id AS second_request_id, requested_at AS returned_at,
       count(*) OVER (PARTITION BY customer_id) AS requests
FROM fact_requests
WINDOW history AS (PARTITION BY customer_id ORDER BY requested_at, request_id)
QUALIFY row_number() OVER history = 2
