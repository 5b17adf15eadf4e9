SELECT column_name, bad_value, count(*) AS row_count
FROM (
  SELECT unnest(['requested_at', 'amount', 'duration_min']),
         unnest([bad_time, bad_amount, bad_duration])
  FROM ($typed_requests) WHERE is_kept
  UNION ALL
  SELECT 'signup_date', bad_date FROM ($typed_customers)
) AS cells(column_name, bad_value)
WHERE bad_value IS NOT NULL
GROUP BY ALL
