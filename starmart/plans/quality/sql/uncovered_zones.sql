SELECT zone, lacking,
       (SELECT count(*) FROM dim_customers WHERE dim_customers.zone = gaps.zone) AS customers
FROM (
  SELECT zone, 'supplier' FROM service_zones ANTI JOIN dim_suppliers USING (zone)
  UNION ALL
  SELECT zone, 'operator' FROM service_zones ANTI JOIN dim_operators USING (zone)
) AS gaps(zone, lacking)
