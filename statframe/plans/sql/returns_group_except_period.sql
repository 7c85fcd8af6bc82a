-- needs: returns_latest
SELECT unit_id, CAST(sum(turnover) AS DECIMAL(38,2)) AS sum_turnover, CAST(sum(employees) AS BIGINT) AS sum_employees,
       count(*) AS n_periods
FROM returns_latest GROUP BY unit_id
