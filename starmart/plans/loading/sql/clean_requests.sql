SELECT request_id, customer_id, supplier_id, operator_id,
       requested_at, amount, duration_min, status, readable
FROM ($cleaned_requests)
