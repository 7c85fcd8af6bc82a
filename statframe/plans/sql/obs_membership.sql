-- needs: obs_latest
SELECT dataflow, ref_area, activity, indicator, time_period, obs_status FROM obs_latest
