-- needs: returns_latest
SELECT unit_id, CAST(substr(period, 1, 4) AS INTEGER) AS year, CAST(sum(turnover) AS DECIMAL(38,2)) AS sum_turnover,
       count(*) AS n_quarters
FROM returns_latest GROUP BY unit_id, CAST(substr(period, 1, 4) AS INTEGER)
