SELECT count(*) FILTER (status = 'completata') AS completed,
       count(*) FILTER (status = 'annullata') AS cancelled,
       count(*) FILTER (status = 'in ritardo') AS late
FROM ($analysis_view)
