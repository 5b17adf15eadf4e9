WITH stored(table_name, key, amount) AS (
  SELECT 'requests', request_id, amount FROM ($warehouse_full_refresh)
  UNION ALL SELECT 'customers', customer_id, NULL FROM ($load_customer_dimension)
  UNION ALL SELECT 'suppliers', supplier_id, NULL FROM ($load_supplier_dimension)
  UNION ALL SELECT 'operators', operator_id, NULL FROM ($load_operator_dimension)
  UNION ALL SELECT 'calendar', date_key::VARCHAR, NULL FROM ($load_calendar_dimension)
)
SELECT table_name, count(key) AS stored_rows, count(DISTINCT key) AS distinct_keys,
       min(key) AS min_key, max(key) AS max_key,
       CASE WHEN table_name = 'requests' THEN coalesce(sum(amount), 0) END::DECIMAL(28, 2)
         AS amount_total
FROM unnest(['customers', 'suppliers', 'operators', 'calendar', 'requests']) AS names(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
