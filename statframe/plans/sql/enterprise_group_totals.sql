-- needs: returns_register_inner
SELECT enterprise_id, period, count(*) AS n_units, count(turnover) AS n_reported,
       CAST(sum(turnover) AS DECIMAL(38,2)) AS turnover, CAST(sum(employees) AS BIGINT) AS employees
FROM returns_register_inner GROUP BY enterprise_id, period
