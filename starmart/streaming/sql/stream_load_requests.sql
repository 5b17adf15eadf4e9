SELECT request_id, customer_id, supplier_id, operator_id,
       requested_at, amount, duration_min, status,
       strftime(requested_at, '%Y%m%d')::INTEGER AS date_key
FROM ($cleaned_requests)
WHERE readable AND NOT lacks_value
