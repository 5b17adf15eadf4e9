SELECT nullif(COLUMNS(*)::VARCHAR, '')
FROM (
  SELECT request_id, strftime(requested_at, '%Y-%m-%d %H:%M') AS requested_at, supplier_name,
         supply_category, zone, amount, duration_min, status
  FROM ($analysis_view)
)
