-- needs: obs_latest
WITH t AS (SELECT dataflow, ref_area, activity, time_period, obs_value, obs_status IN ('A', 'E') AS cond
           FROM obs_latest WHERE indicator = 'TURN'),
     parts AS (SELECT d.dataflow, d.ref_area, d.activity, d.time_period, d.obs_value + x.obs_value + o.obs_value AS v
               FROM (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'DOM') d JOIN (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'EXP') x USING (dataflow, ref_area, activity, time_period)
               JOIN (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'OTH') o USING (dataflow, ref_area, activity, time_period))
SELECT dataflow, ref_area, activity, time_period, obs_value FROM t WHERE cond
UNION ALL
SELECT t.dataflow, t.ref_area, t.activity, t.time_period, p.v FROM t JOIN parts p USING (dataflow, ref_area, activity, time_period)
WHERE t.cond IS NOT TRUE
