WITH customers AS ($load_customer_dimension),
suppliers AS ($load_supplier_dimension),
operators AS ($load_operator_dimension),
requests AS (
  FROM ($request_batch)
  WHERE customer_id IN (SELECT customer_id FROM (FROM dim_customers UNION FROM customers))
    AND supplier_id IN (SELECT supplier_id FROM (FROM dim_suppliers UNION FROM suppliers))
    AND operator_id IN (SELECT operator_id FROM (FROM dim_operators UNION FROM operators))
), merged AS (
  FROM requests UNION ALL FROM fact_requests ANTI JOIN requests USING (request_id)
), compared(table_name, was_stored, is_stored, differs) AS (
  SELECT 'customers', stored.zone IS NOT NULL, true,
         sent.zone IS NOT NULL AND sent IS DISTINCT FROM stored
  FROM dim_customers AS stored FULL JOIN customers AS sent ON sent.customer_id = stored.customer_id
  UNION ALL
  SELECT 'suppliers', stored.zone IS NOT NULL, true,
         sent.zone IS NOT NULL AND sent IS DISTINCT FROM stored
  FROM dim_suppliers AS stored FULL JOIN suppliers AS sent ON sent.supplier_id = stored.supplier_id
  UNION ALL
  SELECT 'operators', stored.zone IS NOT NULL, true,
         sent.zone IS NOT NULL AND sent IS DISTINCT FROM stored
  FROM dim_operators AS stored FULL JOIN operators AS sent ON sent.operator_id = stored.operator_id
  UNION ALL
  SELECT 'requests', stored.status IS NOT NULL, true, merged IS DISTINCT FROM stored
  FROM merged LEFT JOIN fact_requests AS stored ON merged.request_id = stored.request_id
  UNION ALL
  SELECT 'calendar', earlier IS NOT NULL, later IS NOT NULL, false
  FROM (SELECT DISTINCT requested_at::DATE AS earlier FROM fact_requests)
  FULL JOIN (SELECT DISTINCT requested_at::DATE AS later FROM merged) ON earlier = later
), totals(table_name, rejected_rows, amount_total) AS (
  VALUES ('customers', (SELECT count(*) FROM ($cleaned_customers) WHERE NOT is_sound), NULL),
         ('suppliers', (SELECT count(*) FROM ($cleaned_suppliers) WHERE NOT is_sound), NULL),
         ('operators', (SELECT count(*) FROM ($cleaned_operators) WHERE NOT is_sound), NULL),
         ('calendar', 0, NULL),
         ('requests', (SELECT count(*) FROM ($cleaned_requests)) - (SELECT count(*) FROM requests),
          (SELECT coalesce(sum(amount), 0)::DECIMAL(28, 2) FROM merged))
)
SELECT table_name,
       count(*) FILTER (NOT was_stored) AS inserted_rows,
       count(*) FILTER (was_stored AND differs) AS updated_rows,
       count(*) FILTER (NOT is_stored) AS removed_rows,
       rejected_rows,
       count(*) FILTER (is_stored) AS stored_rows,
       amount_total
FROM totals LEFT JOIN compared USING (table_name)
GROUP BY ALL
