-- Every exported request, trimmed and typed, with the text of the values that cannot be read.
WITH trimmed AS (
  SELECT trim(nullif(COLUMNS(*), ''), ($whitespace)) FROM raw_requests
), read AS (
  SELECT *,
         '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number,
         CASE WHEN regexp_full_match(requested_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d')
               AND requested_at >= '0001'
              THEN try_cast(requested_at || ':00' AS TIMESTAMP) END AS time_value,
         CASE WHEN regexp_full_match(replace(amount, ',', '.'), number)
              THEN try_cast(replace(amount, ',', '.') AS DECIMAL(18, 2)) END AS amount_value,
         CASE WHEN regexp_full_match(duration_min, number)
               AND try_cast(duration_min AS DOUBLE) % 1 = 0
              THEN try_cast(try_cast(duration_min AS DOUBLE) AS INTEGER) END AS duration_value
  FROM trimmed
)
SELECT request_id, customer_id, supplier_id, operator_id,
       time_value AS requested_at, amount_value AS amount, duration_value AS duration_min,
       lower(read.status) AS status,
       CASE WHEN time_value IS NULL THEN read.requested_at END AS bad_time,
       CASE WHEN amount_value IS NULL THEN read.amount END AS bad_amount,
       CASE WHEN duration_value IS NULL THEN read.duration_min END AS bad_duration,
       coalesce(lower(read.status) IN ('completata', 'annullata', 'in ritardo'), false) AS is_kept,
       read.status AS sent_status, read.amount AS sent_amount
FROM read
