WITH sliced AS ($view_in_every_slice)
SELECT zone, month, service_category, 'trend' AS panel,
       CASE WHEN month IS NULL THEN strftime(requested_at, '%Y-%m')
            ELSE strftime(requested_at, '%Y-%m-%d') END AS label,
       count(*) AS requests
FROM sliced GROUP BY ALL
UNION ALL
SELECT zone, month, service_category, 'hour', strftime(requested_at, '%H'), count(*)
FROM sliced GROUP BY ALL
UNION ALL
SELECT zone, month, service_category, 'status', known, count(*) FILTER (status = known)
FROM (SELECT *, unnest(['completata', 'annullata', 'in ritardo']) AS known FROM sliced)
GROUP BY ALL
