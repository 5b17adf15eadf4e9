SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS calendar_date,
       year(day)::INTEGER AS year, month(day)::INTEGER AS month_num, day(day)::INTEGER AS day_num,
       ['Lunedì', 'Martedì', 'Mercoledì', 'Giovedì', 'Venerdì', 'Sabato', 'Domenica'][isodow(day)]
         AS weekday_name,
       (isodow(day) >= 6)::INTEGER AS is_weekend
FROM (SELECT DISTINCT requested_at::DATE AS day FROM ($typed_requests) WHERE is_kept)
WHERE day IS NOT NULL
