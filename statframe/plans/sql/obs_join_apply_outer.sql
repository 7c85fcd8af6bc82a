-- needs: obs_latest
SELECT dataflow, ref_area, activity, time_period, coalesce(d.obs_value, 0) + coalesce(o.obs_value, 0) AS obs_value
FROM (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'DOM') d FULL JOIN (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'OTH') o USING (dataflow, ref_area, activity, time_period)
