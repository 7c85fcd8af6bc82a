-- needs: returns_register_inner
SELECT region_code, period, median(CAST(turnover AS DOUBLE)) AS median_turnover
FROM returns_register_inner GROUP BY region_code, period
