WITH jobs AS (SELECT * FROM ($jobs) JOIN dim_operators USING (operator_id)),
loads AS (
  SELECT a.zone, a.starts, count(*) AS running
  FROM jobs AS a JOIN jobs AS b ON a.zone = b.zone AND b.starts <= a.starts AND a.starts < b.ends
  GROUP BY a.zone, a.starts, a.request_id
)
SELECT zone, starts::DATE AS calendar_date, count(*) AS jobs_started, max(running) AS peak_jobs,
       first(starts ORDER BY running DESC, starts) AS peak_at
FROM loads
GROUP BY ALL
