SELECT zone, date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (status = 'annullata') AS cancelled,
       count(*) FILTER (status = 'in ritardo') AS late
FROM fact_requests JOIN dim_operators USING (operator_id)
GROUP BY ALL
