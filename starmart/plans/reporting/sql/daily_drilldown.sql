SELECT requested_at::DATE AS calendar_date, count(*) AS requests
FROM ($analysis_view) WHERE month = '2025-05' GROUP BY ALL
