WITH sliced AS (
  SELECT *, {'zone': zone, 'month': month, 'service_category': service_category} AS slice
  FROM ($view_in_every_slice)
)
SELECT * FROM ($indicators_per_slice)
