WITH per_customer AS (
  SELECT calendar_date, count(*) AS visits
  FROM (SELECT DISTINCT requested_at::DATE AS calendar_date FROM fact_requests)
  JOIN fact_requests ON requested_at::DATE BETWEEN calendar_date - 29 AND calendar_date
  GROUP BY calendar_date, customer_id
)
SELECT calendar_date, sum(visits)::BIGINT AS requests, count(*) AS active_customers,
       count(*) FILTER (visits > 1) AS returning_customers,
       ((20000 * returning_customers // active_customers + 1) // 2 / 100)::DECIMAL(18, 2)
         AS returning_pct
FROM per_customer
GROUP BY calendar_date
