SELECT *,
       ((20000 * requests // sum(requests) OVER () + 1) // 2 / 100)::DECIMAL(18, 2) AS requests_pct
FROM (SELECT service_category, count(*) AS requests FROM ($analysis_view) GROUP BY ALL)
