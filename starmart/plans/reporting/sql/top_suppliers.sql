SELECT row_number() OVER (ORDER BY revenue DESC, supplier_name)::INTEGER AS place, *
FROM (
  SELECT supplier_name, $revenue AS revenue
  FROM ($analysis_view) WHERE zone = 'Valdorsia' AND status <> 'annullata' GROUP BY ALL
)
QUALIFY place <= 5
