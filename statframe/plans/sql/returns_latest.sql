-- needs: returns_typed
SELECT return_id, unit_id, period, turnover, exports, employees, active, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY unit_id, period
    ORDER BY (received_at IS NOT NULL) DESC, received_at DESC, return_id DESC) AS rn
  FROM returns_typed
  WHERE unit_id IS NOT NULL AND period IS NOT NULL
) WHERE rn = 1
