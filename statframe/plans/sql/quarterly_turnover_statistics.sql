-- needs: returns_register_inner
WITH c AS (SELECT region_code, upper(substr(activity_code, 1, 1)) AS section, period, count(DISTINCT unit_id) AS n_units,
             CAST(sum(turnover) AS DECIMAL(38,2)) AS total
           FROM returns_register_inner WHERE turnover IS NOT NULL GROUP BY region_code, upper(substr(activity_code, 1, 1)), period)
SELECT region_code, section, period, n_units, CASE WHEN n_units < 3 THEN NULL ELSE total END AS total, n_units < 3 AS confidential
FROM c
