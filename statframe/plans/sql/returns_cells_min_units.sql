-- needs: returns_register_inner
SELECT region_code, activity_code, period, count(DISTINCT CASE WHEN turnover IS NOT NULL THEN unit_id END) AS n_units,
       CAST(sum(turnover) AS DECIMAL(38,2)) AS sum_turnover
FROM returns_register_inner GROUP BY region_code, activity_code, period
HAVING count(DISTINCT CASE WHEN turnover IS NOT NULL THEN unit_id END) >= 3
