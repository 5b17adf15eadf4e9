SELECT supplier_id,
       CASE WHEN stored.zone IS NULL THEN 'added'
            WHEN sent.zone IS NOT NULL THEN 'changed'
            WHEN supplier_id IN (SELECT supplier_id FROM ($cleaned_suppliers)) THEN 'rejected'
            ELSE 'removed' END AS change_type,
       stored.supplier_name AS old_name, sent.supplier_name AS new_name,
       stored.supply_category AS old_category, sent.supply_category AS new_category,
       stored.zone AS old_zone, sent.zone AS new_zone,
       coalesce(requests, 0) AS stored_requests
FROM dim_suppliers AS stored
FULL JOIN ($load_supplier_dimension) AS sent USING (supplier_id)
LEFT JOIN (SELECT supplier_id, count(*) AS requests FROM fact_requests GROUP BY ALL)
  USING (supplier_id)
WHERE (old_name, old_category, old_zone) IS DISTINCT FROM (new_name, new_category, new_zone)
