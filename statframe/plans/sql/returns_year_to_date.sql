-- needs: returns_latest
SELECT unit_id, period,
  CAST(sum(turnover) OVER (PARTITION BY unit_id, substr(period, 1, 4) ORDER BY period RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_turnover
FROM returns_latest
