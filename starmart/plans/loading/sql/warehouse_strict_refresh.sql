WITH c AS ($cleaned_customers), s AS ($cleaned_suppliers), o AS ($cleaned_operators),
r AS (
  SELECT coalesce(is_sound AND customer_id IN (SELECT customer_id FROM c)
                           AND supplier_id IN (SELECT supplier_id FROM s)
                           AND operator_id IN (SELECT operator_id FROM o), false) AS is_sound
  FROM ($cleaned_requests)
), counted(table_name, cleaned_rows, violating_rows, rows_before) AS (
  SELECT 'customers', count(*), count(*) FILTER (NOT is_sound),
         (SELECT count(*) FROM dim_customers) FROM c
  UNION ALL
  SELECT 'suppliers', count(*), count(*) FILTER (NOT is_sound),
         (SELECT count(*) FROM dim_suppliers) FROM s
  UNION ALL
  SELECT 'operators', count(*), count(*) FILTER (NOT is_sound),
         (SELECT count(*) FROM dim_operators) FROM o
  UNION ALL
  SELECT 'requests', count(*), count(*) FILTER (NOT is_sound),
         (SELECT count(*) FROM fact_requests) FROM r
)
SELECT table_name, cleaned_rows, violating_rows, sum(violating_rows) OVER () = 0 AS published,
       CASE WHEN published THEN cleaned_rows ELSE rows_before END AS stored_rows
FROM counted
