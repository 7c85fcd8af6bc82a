-- needs: obs_latest
SELECT dataflow, ref_area, activity, time_period, t.obs_value AS turn, e.obs_value AS emp
FROM (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'TURN') t FULL JOIN (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'EMP') e USING (dataflow, ref_area, activity, time_period)
