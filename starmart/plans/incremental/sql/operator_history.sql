WITH cleaned AS ($cleaned_operators),
opened AS (SELECT * FROM ($load_operator_dimension) EXCEPT SELECT * FROM dim_operators)
SELECT *, valid_to IS NULL AS is_current
FROM (
  SELECT operator_id, DATE '2025-12-31' AS valid_from,
         CASE WHEN operator_id IN (SELECT operator_id FROM opened)
                OR NOT EXISTS (FROM cleaned WHERE cleaned.operator_id = stored.operator_id)
              THEN DATE '2026-09-30' END AS valid_to,
         zone, service_category
  FROM dim_operators AS stored
  UNION ALL
  SELECT operator_id, DATE '2026-09-30', NULL, zone, service_category FROM opened
)
