WITH shown AS (SELECT *, month AS period FROM ($analysis_view)),
kpis AS (SELECT * FROM ($kpi_slices) WHERE coalesce(zone, month, service_category) IS NULL)
SELECT * FROM ($dashboard_panels)
