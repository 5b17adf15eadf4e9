SELECT customer_id, count(*) AS requests, count(*) > 1 AS is_returning, $revenue AS revenue,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM fact_requests
GROUP BY ALL
