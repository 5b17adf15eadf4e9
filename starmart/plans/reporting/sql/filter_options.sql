SELECT filter_name,
       row_number() OVER (PARTITION BY filter_name ORDER BY choice)::INTEGER AS place, choice
FROM (
  SELECT DISTINCT unnest(['zone', 'month', 'service_category']) AS filter_name,
                  unnest([zone, month, service_category]) AS choice
  FROM ($analysis_view)
)
UNION ALL
VALUES ('zone', 0, 'Tutte'), ('month', 0, 'Tutti'), ('service_category', 0, 'Tutte')
