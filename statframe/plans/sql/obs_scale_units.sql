-- needs: obs_latest
SELECT dataflow, ref_area, activity, time_period, indicator, CAST(obs_value * power(10.0, unit_mult) AS DOUBLE) AS obs_value
FROM obs_latest
