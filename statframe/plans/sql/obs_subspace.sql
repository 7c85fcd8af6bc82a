-- needs: obs_latest
SELECT dataflow, activity, time_period, obs_value FROM obs_latest WHERE ref_area = 'NAT' AND indicator = 'TURN'
