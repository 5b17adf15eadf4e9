SELECT status, count(*) AS row_count FROM ($typed_requests) WHERE NOT is_kept GROUP BY ALL
