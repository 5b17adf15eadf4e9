-- The distinct customers with any value, and whether each can be loaded.
SELECT *,
       customer_id IS NOT NULL AND zone IS NOT NULL AND signup_date IS NOT NULL
         AND count(*) OVER (PARTITION BY customer_id) = 1 AS is_sound
FROM (SELECT DISTINCT * FROM ($typed_customers))
WHERE coalesce(customer_id, zone, signup_date::VARCHAR, bad_date) IS NOT NULL
