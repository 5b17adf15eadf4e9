SELECT hour(requested_at)::INTEGER AS hour_of_day, count(*) AS requests
FROM ($analysis_view) GROUP BY ALL
