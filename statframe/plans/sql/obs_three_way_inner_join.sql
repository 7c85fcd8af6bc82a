-- needs: obs_latest
SELECT t.dataflow, t.ref_area, t.activity, t.time_period, t.obs_value AS turn, d.obs_value AS dom, e.obs_value AS emp
FROM (SELECT * FROM obs_latest WHERE indicator = 'TURN') t
JOIN (SELECT * FROM obs_latest WHERE indicator = 'DOM') d USING (dataflow, ref_area, activity, time_period)
JOIN (SELECT * FROM obs_latest WHERE indicator = 'EMP') e USING (dataflow, ref_area, activity, time_period)
