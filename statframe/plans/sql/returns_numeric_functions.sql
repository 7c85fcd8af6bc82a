-- needs: returns_latest
SELECT unit_id, period,
  CAST(round(turnover / 1000, 1) AS DECIMAL(20,1)) AS turnover_k,
  CAST(CASE WHEN turnover >= 0 THEN floor(turnover / 100) ELSE ceil(turnover / 100) END / 10 AS DECIMAL(20,1)) AS trunc_k,
  CAST(ceil(turnover / 1000) AS BIGINT) AS ceil_k,
  CAST(floor(turnover / 1000) AS BIGINT) AS floor_k,
  abs(turnover) AS abs_turnover,
  CASE WHEN turnover > 0 THEN ln(CAST(turnover AS DOUBLE)) END AS ln_turnover,
  CASE WHEN employees >= 0 THEN sqrt(CAST(employees AS DOUBLE)) END AS sqrt_employees,
  power(CAST(employees AS DOUBLE), 2) AS emp_squared,
  CAST(employees % 10 AS BIGINT) AS emp_mod
FROM returns_latest
