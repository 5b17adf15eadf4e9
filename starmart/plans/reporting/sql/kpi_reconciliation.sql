SELECT *, coalesce(fact_value, 0) = coalesce(view_value, 0) AS is_match
FROM (
  SELECT unnest(['requests', 'revenue', 'avg_duration', 'returning_pct']) AS metric,
         unnest((SELECT [requests, revenue, avg_duration, returning_pct] FROM ($kpi_global)))
           ::DECIMAL(28, 2) AS fact_value,
         unnest([requests, revenue, avg_duration, returning_pct])::DECIMAL(28, 2) AS view_value
  FROM ($kpi_slices)
  WHERE coalesce(zone, month, service_category) IS NULL
)
