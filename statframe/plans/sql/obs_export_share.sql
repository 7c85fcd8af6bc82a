-- needs: obs_latest
SELECT e.dataflow, e.ref_area, e.activity, e.time_period, e.obs_value / NULLIF(t.obs_value, 0) AS obs_value
FROM (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'EXP') e JOIN (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'TURN') t USING (dataflow, ref_area, activity, time_period)
