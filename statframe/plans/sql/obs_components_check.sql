-- needs: obs_latest
WITH parts AS (SELECT d.dataflow, d.ref_area, d.activity, d.time_period, d.obs_value + x.obs_value + o.obs_value AS v
               FROM (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'DOM') d JOIN (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'EXP') x USING (dataflow, ref_area, activity, time_period)
               JOIN (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'OTH') o USING (dataflow, ref_area, activity, time_period)),
     c AS (SELECT t.dataflow, t.ref_area, t.activity, t.time_period, t.obs_value - p.v AS imbalance
           FROM (SELECT dataflow, ref_area, activity, time_period, obs_value FROM obs_latest WHERE indicator = 'TURN') t JOIN parts p USING (dataflow, ref_area, activity, time_period))
SELECT dataflow, ref_area, activity, time_period, abs(imbalance) <= 1 AS bool_var, imbalance,
       CASE WHEN NOT (abs(imbalance) <= 1) THEN 'E_COMPONENTS' END AS errorcode,
       CASE WHEN NOT (abs(imbalance) <= 1) THEN 1 END AS errorlevel
FROM c
