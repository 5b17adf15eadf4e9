SELECT r.*, strftime(requested_at, '%Y%m%d')::INTEGER AS date_key, supplier_name, supply_category,
       service_category, o.zone, strftime(requested_at, '%Y-%m') AS month
FROM fact_requests AS r
JOIN dim_suppliers USING (supplier_id)
JOIN dim_operators AS o USING (operator_id)
