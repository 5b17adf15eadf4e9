WITH zones AS (SELECT unnest(['Valdorsia', 'Capo Zefrino', NULL]) AS zone),
months AS (SELECT *, unnest(['2025-05', NULL]) AS month FROM zones),
wanted AS (SELECT *, unnest(['Hedge care', NULL]) AS service_category FROM months)
SELECT wanted.*, coalesce(found.requests, 0) AS requests, coalesce(revenue, 0) AS revenue,
       CASE WHEN found.requests IS NULL THEN 0 ELSE avg_duration END AS avg_duration,
       coalesce(returning_pct, 0) AS returning_pct
FROM wanted LEFT JOIN ($kpi_cube) AS found
  ON wanted.zone IS NOT DISTINCT FROM found.zone
 AND wanted.month IS NOT DISTINCT FROM found.month
 AND wanted.service_category IS NOT DISTINCT FROM found.service_category
