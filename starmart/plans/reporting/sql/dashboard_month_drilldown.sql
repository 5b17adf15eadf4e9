WITH shown AS (SELECT *, strftime(requested_at, '%Y-%m-%d') AS period FROM ($slice_requests)),
kpis AS (
  SELECT * FROM ($kpi_slices)
  WHERE zone = 'Valdorsia' AND month = '2025-05' AND service_category = 'Hedge care'
)
SELECT * FROM ($dashboard_panels)
