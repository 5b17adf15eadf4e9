WITH batch AS ($load_customer_dimension)
SELECT batch.*,
       CASE WHEN stored.customer_id IS NULL THEN 'inserted'
            WHEN batch IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS action
FROM batch LEFT JOIN dim_customers AS stored ON batch.customer_id = stored.customer_id
UNION ALL
SELECT *, 'unchanged' FROM dim_customers ANTI JOIN batch USING (customer_id)
