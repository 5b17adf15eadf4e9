SELECT c.zone AS customer_zone, year(requested_at)::INTEGER AS year,
       (isodow(requested_at) >= 6)::INTEGER AS is_weekend, count(*) AS requests,
       count(*) FILTER (o.zone = c.zone) AS served_locally,
       count(*) FILTER (s.zone = c.zone) AS supplied_locally,
       (sum(amount) FILTER (status <> 'annullata'))::DECIMAL(28, 2) AS revenue
FROM fact_requests
JOIN dim_customers AS c USING (customer_id)
JOIN dim_suppliers AS s USING (supplier_id)
JOIN dim_operators AS o USING (operator_id)
GROUP BY ALL
