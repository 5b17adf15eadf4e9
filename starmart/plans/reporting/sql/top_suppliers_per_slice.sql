SELECT zone, month, service_category,
       row_number() OVER (PARTITION BY zone, month, service_category
                          ORDER BY revenue DESC, supplier_name)::INTEGER AS place,
       supplier_name, revenue
FROM (
  SELECT zone, month, service_category, supplier_name, $revenue AS revenue
  FROM ($view_in_every_slice) WHERE status <> 'annullata' GROUP BY ALL
)
QUALIFY place <= 5
