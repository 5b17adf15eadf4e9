SELECT strftime(requested_at, '%Y-%m') AS month, supplier_id, count(*) AS requests,
       $revenue AS revenue
FROM ($upsert_requests)
GROUP BY ALL
