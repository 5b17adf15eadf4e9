SELECT *, rank() OVER (PARTITION BY zone, service_category ORDER BY revenue DESC) AS revenue_rank
FROM (
  SELECT operator_id, zone, service_category, count(request_id) AS requests,
         count(*) FILTER (status <> 'annullata') AS served,
         count(*) FILTER (status = 'in ritardo') AS late, $revenue AS revenue,
         late / nullif(served, 0) AS late_rate,
         median(duration_min::DOUBLE) FILTER (status <> 'annullata') AS median_duration
  FROM dim_operators LEFT JOIN fact_requests USING (operator_id)
  GROUP BY operator_id, zone, service_category
)
