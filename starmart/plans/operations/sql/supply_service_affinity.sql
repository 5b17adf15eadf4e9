SELECT service_category, supply_category, requests,
       requests / sum(requests) OVER (PARTITION BY service_category) AS share,
       share / (sum(requests) OVER (PARTITION BY supply_category) / sum(requests) OVER ()) AS lift,
       coalesce(list_contains(preferred_supplies, supply_category), false) AS is_preferred
FROM (
  SELECT service_category, supply_category, count(*) AS requests FROM ($analysis_view) GROUP BY ALL
)
LEFT JOIN service_types USING (service_category)
