SELECT month, count(*) AS requests FROM ($analysis_view) GROUP BY ALL
