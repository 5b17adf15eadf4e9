-- The panels for the enclosing statement's `shown` rows, which have a `period`, and its `kpis`.
SELECT panel, label, value::DECIMAL(28, 2) AS value
FROM (
  SELECT 'global', unnest(['requests', 'revenue', 'avg_duration', 'returning_pct']),
         unnest([requests, revenue, avg_duration, returning_pct]) FROM ($kpi_global)
  UNION ALL
  SELECT 'kpi', unnest(['requests', 'revenue', 'avg_duration', 'returning_pct']),
         unnest([requests, revenue, avg_duration, returning_pct]) FROM kpis
  UNION ALL SELECT 'trend', period, count(*) FROM shown GROUP BY ALL
  UNION ALL SELECT 'zone', zone, count(*) FROM shown GROUP BY ALL
  UNION ALL SELECT 'category', service_category, count(*) FROM shown GROUP BY ALL
  UNION ALL SELECT 'hour', strftime(requested_at, '%H'), count(*) FROM shown GROUP BY ALL
  UNION ALL
  SELECT 'category_pct', service_category,
         ((20000 * count(*) // (SELECT requests FROM kpis) + 1) // 2 / 100)::DECIMAL(18, 2)
  FROM shown GROUP BY service_category
  UNION ALL
  SELECT 'status', status, count(request_id)
  FROM unnest(['completata', 'annullata', 'in ritardo']) AS known(status)
  LEFT JOIN shown USING (status) GROUP BY ALL
  UNION ALL
  (SELECT 'top_supplier', supplier_name, $revenue FROM shown WHERE status <> 'annullata'
   GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 5)
) AS panels(panel, label, value)
