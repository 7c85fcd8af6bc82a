-- needs: obs_latest
WITH a AS (SELECT x.dataflow, x.ref_area, x.activity, x.time_period, x.obs_value > o.obs_value AS v
           FROM (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'EXP') x JOIN (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'OTH') o USING (dataflow, ref_area, activity, time_period)),
     b AS (SELECT d.dataflow, d.ref_area, d.activity, d.time_period, d.obs_value > x.obs_value AS v
           FROM (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'DOM') d JOIN (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'EXP') x USING (dataflow, ref_area, activity, time_period))
SELECT a.dataflow, a.ref_area, a.activity, a.time_period, a.v AND b.v AS and_var, a.v OR b.v AS or_var, a.v <> b.v AS xor_var
FROM a JOIN b USING (dataflow, ref_area, activity, time_period)
