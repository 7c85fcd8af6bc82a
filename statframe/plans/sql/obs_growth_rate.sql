-- needs: obs_latest
WITH t AS (SELECT dataflow, ref_area, activity, time_period, obs_value, (CAST(substr(time_period, 1, 4) AS INTEGER) * 12 + CASE
    WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN (CAST(substr(time_period, 7, 1) AS INTEGER) - 1) * 3
    WHEN regexp_matches(time_period, '^[0-9]{4}-[0-9]{2}$') THEN CAST(substr(time_period, 6, 2) AS INTEGER) - 1
    ELSE 0 END) AS m
           FROM obs_latest WHERE indicator = 'TURN' AND freq = 'Q')
SELECT c.dataflow, c.ref_area, c.activity, c.time_period, 100 * (c.obs_value / NULLIF(p.obs_value, 0) - 1) AS growth_pct
FROM t c JOIN t p ON c.dataflow = p.dataflow AND c.ref_area = p.ref_area AND c.activity = p.activity AND c.m = p.m + 3
