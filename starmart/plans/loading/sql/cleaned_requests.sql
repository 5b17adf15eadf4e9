-- The distinct requests with a valid status, and the faults that need no other table.
SELECT *,
       request_id IS NOT NULL AND count(*) OVER (PARTITION BY request_id) > 1 AS shares_key,
       request_id IS NULL OR customer_id IS NULL OR supplier_id IS NULL OR operator_id IS NULL
         OR (requested_at IS NULL AND bad_time IS NULL) AS lacks_value,
       coalesce(bad_time, bad_amount, bad_duration) IS NULL AS readable,
       readable AND NOT lacks_value AND NOT shares_key AS is_sound
FROM (
  SELECT DISTINCT * EXCLUDE (is_kept, sent_status, sent_amount) FROM ($typed_requests) WHERE is_kept
)
