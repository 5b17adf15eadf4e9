WITH sliced AS (SELECT *, {'month': month, 'zone': zone} AS slice FROM ($analysis_view))
SELECT * EXCLUDE (active_customers) FROM ($indicators_per_slice)
