-- The distinct suppliers with any value, and whether each can be loaded.
SELECT *,
       supplier_id || supplier_name || supply_category || zone IS NOT NULL
         AND count(*) OVER (PARTITION BY supplier_id) = 1 AS is_sound
FROM (SELECT DISTINCT trim(nullif(COLUMNS(*), ''), ($whitespace)) FROM raw_suppliers)
WHERE coalesce(supplier_id, supplier_name, supply_category, zone) IS NOT NULL
