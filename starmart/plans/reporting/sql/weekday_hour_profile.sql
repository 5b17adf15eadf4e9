WITH dated AS (SELECT *, isodow(requested_at) AS weekday FROM fact_requests),
days AS (
  SELECT weekday, count(DISTINCT requested_at::DATE) AS calendar_days FROM dated GROUP BY ALL
)
SELECT ['Lunedì', 'Martedì', 'Mercoledì', 'Giovedì', 'Venerdì', 'Sabato', 'Domenica'][weekday]
         AS weekday_name,
       hour(requested_at)::INTEGER AS hour_of_day, (weekday >= 6)::INTEGER AS is_weekend,
       count(*) AS requests, calendar_days, count(*) / calendar_days AS requests_per_day
FROM dated JOIN days USING (weekday)
GROUP BY weekday, hour_of_day, calendar_days
