SELECT * EXCLUDE (reasons), strftime(requested_at, '%Y%m%d')::INTEGER AS date_key
FROM ($labelled_requests)
WHERE reasons = ''
