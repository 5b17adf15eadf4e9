WITH members AS (
  SELECT *, strftime(signup_date, '%Y-%m') AS cohort,
         count(*) OVER (PARTITION BY cohort) AS cohort_size
  FROM dim_customers
)
SELECT cohort, date_diff('month', signup_date, requested_at::DATE)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers, count(*) AS requests,
       active_customers / cohort_size AS retention
FROM members JOIN fact_requests USING (customer_id)
GROUP BY cohort, months_since, cohort_size
