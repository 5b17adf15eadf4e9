WITH active AS (
  SELECT DISTINCT customer_id, strftime(requested_at, '%Y-%m') AS month,
                  year(requested_at) * 12 + month(requested_at) AS number
  FROM fact_requests
), gaps AS (
  SELECT *, number - lag(number) OVER history AS since_last,
         lead(number) OVER history - number AS until_next
  FROM active WINDOW history AS (PARTITION BY customer_id ORDER BY number)
)
SELECT month, count(*) AS active_customers, count(*) FILTER (since_last IS NULL) AS new_customers,
       count(*) FILTER (since_last = 1) AS retained_customers,
       count(*) FILTER (since_last > 1) AS won_back_customers,
       (SELECT count(*) FROM gaps AS earlier
        WHERE earlier.number = gaps.number - 1 AND earlier.until_next IS DISTINCT FROM 1)
         AS lost_customers
FROM gaps
GROUP BY month, number
