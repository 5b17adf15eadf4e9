WITH batch AS ($request_batch)
SELECT batch.*,
       CASE WHEN stored.request_id IS NULL THEN 'inserted'
            WHEN batch IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS action
FROM batch LEFT JOIN fact_requests AS stored ON batch.request_id = stored.request_id
UNION ALL
SELECT *, 'unchanged' FROM fact_requests ANTI JOIN batch USING (request_id)
