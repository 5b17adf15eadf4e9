-- The indicators for each value of the struct `slice` in the enclosing statement's `sliced`.
-- Quotients are rounded in whole numbers, so that an exact half stays exact.
WITH additive AS (
  SELECT slice, count(*) AS requests, $revenue AS revenue,
         count(*) FILTER (status <> 'annullata') AS served,
         sum(duration_min) FILTER (status <> 'annullata') AS minutes,
         count(duration_min) FILTER (status <> 'annullata') AS timed
  FROM sliced GROUP BY slice
), customers AS (
  SELECT slice, count(*) AS active, count(*) FILTER (visits > 1) AS returned
  FROM (SELECT slice, count(*) AS visits FROM sliced GROUP BY slice, customer_id)
  GROUP BY slice
)
SELECT unnest(slice), requests, revenue,
       CASE WHEN served = 0 THEN 0
            WHEN timed > 0 THEN sign(minutes) * ((200 * abs(minutes) + timed) // (2 * timed)) / 100
       END::DECIMAL(18, 2) AS avg_duration,
       active AS active_customers,
       ((20000 * returned + active) // (2 * active) / 100)::DECIMAL(18, 2) AS returning_pct
FROM additive JOIN customers USING (slice)
