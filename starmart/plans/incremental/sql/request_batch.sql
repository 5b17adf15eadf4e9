-- The exported requests that an incremental load accepts.
SELECT request_id, customer_id, supplier_id, operator_id,
       requested_at, amount, duration_min, status
FROM ($cleaned_requests)
WHERE is_sound
