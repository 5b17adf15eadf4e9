-- The served requests with a positive duration, as intervals.
SELECT request_id, operator_id, requested_at AS starts,
       requested_at + to_minutes(duration_min::BIGINT) AS ends
FROM fact_requests
WHERE status <> 'annullata' AND duration_min > 0
