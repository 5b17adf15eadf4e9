-- The cleaned requests with all reasons for which a load rejects them.
SELECT request_id, customer_id, supplier_id, operator_id,
       requested_at, amount, duration_min, status,
       concat_ws(',',
         CASE WHEN shares_key THEN 'duplicate_key' END,
         CASE WHEN lacks_value THEN 'missing_value' END,
         CASE WHEN bad_time IS NOT NULL THEN 'bad_time' END,
         CASE WHEN bad_amount IS NOT NULL THEN 'bad_amount' END,
         CASE WHEN bad_duration IS NOT NULL THEN 'bad_duration' END,
         CASE WHEN customer_id IS NOT NULL AND c.zone IS NULL THEN 'unknown_customer' END,
         CASE WHEN supplier_id IS NOT NULL AND s.zone IS NULL THEN 'unknown_supplier' END,
         CASE WHEN operator_id IS NOT NULL AND o.zone IS NULL THEN 'unknown_operator' END
       ) AS reasons
FROM ($cleaned_requests)
LEFT JOIN ($load_customer_dimension) AS c USING (customer_id)
LEFT JOIN ($load_supplier_dimension) AS s USING (supplier_id)
LEFT JOIN ($load_operator_dimension) AS o USING (operator_id)
