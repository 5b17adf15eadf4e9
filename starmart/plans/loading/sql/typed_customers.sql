-- Every exported customer, trimmed and typed, with the text of a date that cannot be read.
WITH read AS (
  SELECT *,
         CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') AND signup_date >= '0001'
              THEN try_cast(signup_date AS DATE) END AS date_value
  FROM (SELECT trim(nullif(COLUMNS(*), ''), ($whitespace)) FROM raw_customers)
)
SELECT customer_id, zone, date_value AS signup_date,
       CASE WHEN date_value IS NULL THEN read.signup_date END AS bad_date
FROM read
