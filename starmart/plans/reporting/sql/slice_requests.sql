SELECT * FROM ($analysis_view)
WHERE zone = 'Valdorsia' AND month = '2025-05' AND service_category = 'Hedge care'
