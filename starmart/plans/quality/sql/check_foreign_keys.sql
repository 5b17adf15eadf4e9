WITH used AS (
  SELECT unnest(['customer_id', 'supplier_id', 'operator_id']) AS column_name,
         unnest([customer_id, supplier_id, operator_id]) AS key_value
  FROM ($cleaned_requests)
), exported(column_name, id) AS (
  SELECT 'customer_id', customer_id FROM raw_customers
  UNION ALL SELECT 'supplier_id', supplier_id FROM raw_suppliers
  UNION ALL SELECT 'operator_id', operator_id FROM raw_operators
)
SELECT column_name, key_value, count(*) AS row_count
FROM used
ANTI JOIN (SELECT column_name, trim(nullif(id, ''), ($whitespace)) AS key_value FROM exported)
  USING (column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
