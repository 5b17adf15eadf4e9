WITH months AS (
  SELECT zone, month, year(requested_at) * 12 + month(requested_at) AS number,
         count(*) AS requests, $revenue AS revenue
  FROM ($analysis_view) GROUP BY ALL
)
SELECT m.zone, m.month, m.requests, m.revenue,
       coalesce(previous.requests, 0) AS previous_requests,
       coalesce(year_ago.requests, 0) AS year_ago_requests,
       m.requests / previous.requests - 1 AS growth
FROM months AS m
LEFT JOIN months AS previous ON previous.zone = m.zone AND previous.number = m.number - 1
LEFT JOIN months AS year_ago ON year_ago.zone = m.zone AND year_ago.number = m.number - 12
