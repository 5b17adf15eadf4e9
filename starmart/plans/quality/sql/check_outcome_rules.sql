SELECT request_id, rule, status, amount, duration_min, min_minutes, max_minutes
FROM (
  SELECT *, unnest(['no_bounds', 'cancelled_with_duration', 'cancelled_with_amount',
                    'missing_duration', 'completed_out_of_range', 'late_out_of_range']) AS rule
  FROM fact_requests
  LEFT JOIN dim_operators USING (operator_id)
  LEFT JOIN service_types USING (service_category)
)
WHERE CASE rule
  WHEN 'no_bounds' THEN min_minutes IS NULL
  WHEN 'cancelled_with_duration' THEN status = 'annullata' AND duration_min IS NOT NULL
  WHEN 'cancelled_with_amount' THEN status = 'annullata' AND amount <> 0
  WHEN 'missing_duration' THEN status <> 'annullata' AND duration_min IS NULL
  WHEN 'completed_out_of_range'
    THEN status = 'completata' AND (duration_min < min_minutes OR duration_min > max_minutes)
  ELSE status = 'in ritardo' AND (duration_min <= max_minutes OR duration_min / 2 > max_minutes)
END
