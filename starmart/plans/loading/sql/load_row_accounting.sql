WITH exported(table_name, rows_read, invalid_status, empty_rows) AS (
  SELECT 'customers', count(*), 0, count(*) FILTER (concat(*COLUMNS(*)) = '') FROM raw_customers
  UNION ALL
  SELECT 'suppliers', count(*), 0, count(*) FILTER (concat(*COLUMNS(*)) = '') FROM raw_suppliers
  UNION ALL
  SELECT 'operators', count(*), 0, count(*) FILTER (concat(*COLUMNS(*)) = '') FROM raw_operators
  UNION ALL
  SELECT 'requests', count(*), count(*) FILTER (NOT is_kept), 0 FROM ($typed_requests)
), cleaned(table_name, cleaned_rows, loaded_rows) AS (
  SELECT 'customers', count(*), count(*) FILTER (is_sound) FROM ($cleaned_customers)
  UNION ALL
  SELECT 'suppliers', count(*), count(*) FILTER (is_sound) FROM ($cleaned_suppliers)
  UNION ALL
  SELECT 'operators', count(*), count(*) FILTER (is_sound) FROM ($cleaned_operators)
  UNION ALL
  SELECT 'requests', count(*), count(*) FILTER (reasons = '') FROM ($labelled_requests)
)
SELECT exported.*, rows_read - invalid_status - empty_rows - cleaned_rows AS duplicate_rows,
       cleaned_rows - loaded_rows AS rejected_rows, loaded_rows
FROM exported JOIN cleaned USING (table_name)
