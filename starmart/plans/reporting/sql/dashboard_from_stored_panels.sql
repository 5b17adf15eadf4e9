WITH shown AS (SELECT *, month AS period FROM ($analysis_view) WHERE zone = 'Valdorsia'),
kpis AS (
  SELECT * FROM ($kpi_slices) WHERE zone = 'Valdorsia' AND coalesce(month, service_category) IS NULL
)
SELECT * FROM ($dashboard_panels)
