SELECT c.zone AS customer_zone, o.zone AS operator_zone, s.zone AS supplier_zone,
       coalesce(c.zone = o.zone AND o.zone = s.zone, false) AS coherent,
       count(*) AS requests, $revenue AS revenue
FROM fact_requests
LEFT JOIN dim_customers AS c USING (customer_id)
LEFT JOIN dim_operators AS o USING (operator_id)
LEFT JOIN dim_suppliers AS s USING (supplier_id)
GROUP BY ALL
