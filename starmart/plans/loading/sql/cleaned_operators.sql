-- The distinct operators with any value, and whether each can be loaded.
SELECT *,
       operator_id || zone || service_category IS NOT NULL
         AND count(*) OVER (PARTITION BY operator_id) = 1 AS is_sound
FROM (SELECT DISTINCT trim(nullif(COLUMNS(*), ''), ($whitespace)) FROM raw_operators)
WHERE coalesce(operator_id, zone, service_category) IS NOT NULL
