-- Each row of the view once for each of its eight slices, with null for a filter that is off.
SELECT * EXCLUDE (filters)
         REPLACE (CASE WHEN filters & 1 > 0 THEN zone END AS zone,
                  CASE WHEN filters & 2 > 0 THEN month END AS month,
                  CASE WHEN filters & 4 > 0 THEN service_category END AS service_category)
FROM (SELECT *, unnest(range(8)) AS filters FROM ($analysis_view))
