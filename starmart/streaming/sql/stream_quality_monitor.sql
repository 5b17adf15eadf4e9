SELECT requested_at::DATE AS calendar_date, count(*) AS rows_seen,
       count(*) FILTER (NOT is_kept) AS invalid_status,
       count(*) FILTER (is_kept AND sent_status <> status) AS recased_status,
       count(*) FILTER (is_kept AND amount IS NOT NULL AND sent_amount LIKE '%,%') AS comma_amounts,
       count(coalesce(bad_time, bad_amount, bad_duration)) FILTER (is_kept) AS unreadable_rows,
       count(*) FILTER (is_kept AND request_id || customer_id || supplier_id || operator_id IS NULL)
         AS missing_ids
FROM ($typed_requests)
GROUP BY ALL
