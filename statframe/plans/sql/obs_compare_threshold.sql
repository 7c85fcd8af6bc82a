-- needs: obs_latest
SELECT dataflow, ref_area, activity, time_period, obs_value * power(10.0, unit_mult) >= 1000000000 AS bool_var
FROM obs_latest WHERE indicator = 'TURN'
