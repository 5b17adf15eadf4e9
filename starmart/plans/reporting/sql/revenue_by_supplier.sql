SELECT *, row_number() OVER ranking AS place,
       (sum(revenue) OVER ranking)::DECIMAL(28, 2) AS running_revenue,
       running_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS running_share
FROM (
  SELECT supplier_name, count(DISTINCT supplier_id) AS suppliers, count(*) AS requests,
         $revenue AS revenue
  FROM ($analysis_view) WHERE status <> 'annullata' GROUP BY ALL
)
WINDOW ranking AS (ORDER BY revenue DESC, supplier_name)
