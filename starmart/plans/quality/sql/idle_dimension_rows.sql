WITH listed(entity, entity_id, zone) AS (
  SELECT 'customer', customer_id, zone FROM dim_customers
  UNION ALL SELECT 'supplier', supplier_id, zone FROM dim_suppliers
  UNION ALL SELECT 'operator', operator_id, zone FROM dim_operators
), involved AS (
  SELECT unnest(['customer', 'supplier', 'operator']) AS entity,
         unnest([customer_id, supplier_id, operator_id]) AS entity_id, status
  FROM fact_requests
)
SELECT entity, entity_id, zone, count(status) AS cancelled_requests
FROM listed LEFT JOIN involved USING (entity, entity_id)
GROUP BY ALL
HAVING count(*) FILTER (status <> 'annullata') = 0
