SELECT * FROM ($labelled_requests) WHERE reasons <> ''
