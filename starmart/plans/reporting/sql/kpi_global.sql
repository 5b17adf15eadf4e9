SELECT requests, revenue,
       (sign(minutes) * ((200 * abs(minutes) + timed) // nullif(2 * timed, 0)) / 100)
         ::DECIMAL(18, 2) AS avg_duration,
       active AS active_customers, returned AS returning_customers,
       ((20000 * returned + active) // nullif(2 * active, 0) / 100)::DECIMAL(18, 2) AS returning_pct
FROM (
  SELECT count(*) AS requests,
         (sum(amount) FILTER (status <> 'annullata'))::DECIMAL(28, 2) AS revenue,
         sum(duration_min) FILTER (status <> 'annullata') AS minutes,
         count(duration_min) FILTER (status <> 'annullata') AS timed,
         count(DISTINCT customer_id) AS active,
         (SELECT count(*)
          FROM (SELECT 1 FROM fact_requests GROUP BY customer_id HAVING count(*) > 1)) AS returned
  FROM fact_requests
)
