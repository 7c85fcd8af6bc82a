-- needs: returns_register_inner
SELECT region_code, period,
       stddev_pop(CAST(turnover AS DOUBLE)) AS stddev_pop, stddev_samp(CAST(turnover AS DOUBLE)) AS stddev_samp,
       var_pop(CAST(turnover AS DOUBLE)) AS var_pop, var_samp(CAST(turnover AS DOUBLE)) AS var_samp
FROM returns_register_inner GROUP BY region_code, period
