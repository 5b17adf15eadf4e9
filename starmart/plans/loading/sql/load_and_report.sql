WITH sliced AS (
  SELECT *, {'month': strftime(requested_at, '%Y-%m'), 'zone': zone} AS slice
  FROM ($warehouse_full_refresh) JOIN ($load_operator_dimension) USING (operator_id)
)
SELECT * EXCLUDE (active_customers) FROM ($indicators_per_slice)
