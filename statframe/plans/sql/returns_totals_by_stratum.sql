-- needs: returns_register_inner
SELECT region_code, activity_code, period, count(*) AS n_rows, count(turnover) AS n_turnover,
       CAST(sum(turnover) AS DECIMAL(38,2)) AS sum_turnover, CAST(avg(turnover) AS DOUBLE) AS avg_turnover,
       min(turnover) AS min_turnover, max(turnover) AS max_turnover
FROM returns_register_inner GROUP BY region_code, activity_code, period
