SELECT table_name, key_value, count(*) AS row_count
FROM (
  SELECT 'customers', customer_id FROM ($cleaned_customers)
  UNION ALL SELECT 'suppliers', supplier_id FROM ($cleaned_suppliers)
  UNION ALL SELECT 'operators', operator_id FROM ($cleaned_operators)
  UNION ALL SELECT 'requests', request_id FROM ($cleaned_requests)
) AS keys(table_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
