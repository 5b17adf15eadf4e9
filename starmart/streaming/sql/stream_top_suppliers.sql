SELECT zone, place, supplier_name, revenue
FROM ($top_suppliers_per_slice)
WHERE zone IS NOT NULL AND month IS NULL AND service_category IS NULL
