WITH required(table_name, column_name) AS (
  SELECT 'customers', unnest(['customer_id', 'zone', 'signup_date'])
  UNION ALL SELECT 'suppliers', unnest(['supplier_id', 'supplier_name', 'supply_category', 'zone'])
  UNION ALL SELECT 'operators', unnest(['operator_id', 'zone', 'service_category'])
  UNION ALL SELECT 'requests', unnest(['request_id', 'customer_id', 'supplier_id', 'operator_id',
                                       'requested_at', 'status'])
), cleaned AS (
  SELECT 'customers' AS table_name, customer_id, zone,
         coalesce(signup_date::VARCHAR, bad_date) AS signup_date FROM ($cleaned_customers)
  UNION ALL BY NAME SELECT 'suppliers' AS table_name, * EXCLUDE (is_sound) FROM ($cleaned_suppliers)
  UNION ALL BY NAME SELECT 'operators' AS table_name, * EXCLUDE (is_sound) FROM ($cleaned_operators)
  UNION ALL BY NAME
  SELECT 'requests' AS table_name, request_id, customer_id, supplier_id, operator_id, status,
         coalesce(requested_at::VARCHAR, bad_time) AS requested_at FROM ($cleaned_requests)
), cells AS (
  SELECT *, 1 AS present
  FROM cleaned UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, count(present) AS cleaned_rows,
       count(present) - count(cell) AS null_rows, count(*) FILTER (cell = '') AS blank_rows
FROM required LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
