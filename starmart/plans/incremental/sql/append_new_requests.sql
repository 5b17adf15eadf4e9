SELECT *, false AS appended FROM fact_requests
UNION ALL
SELECT *, true FROM ($request_batch) ANTI JOIN fact_requests USING (request_id)
