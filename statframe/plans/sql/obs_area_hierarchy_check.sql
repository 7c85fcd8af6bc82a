-- needs: obs_latest
WITH rules AS (SELECT DISTINCT rule_id, parent_code, child_code, sign FROM hierarchy_rules WHERE ruleset = 'HR_AREA'),
kids AS (SELECT rule_id, parent_code, count(*) AS n FROM rules GROUP BY rule_id, parent_code),
c AS (SELECT o.dataflow, o.activity, o.indicator, o.time_period, r.rule_id, count(o.obs_value) AS nn, sum(r.sign * o.obs_value) AS s
      FROM obs_latest o JOIN rules r ON o.ref_area = r.child_code
      GROUP BY o.dataflow, o.activity, o.indicator, o.time_period, r.rule_id),
e AS (SELECT c.dataflow, c.activity, c.indicator, c.time_period, c.rule_id AS ruleid, p.obs_value - c.s AS imbalance
      FROM c JOIN kids k ON c.rule_id = k.rule_id
      JOIN obs_latest p ON p.ref_area = k.parent_code AND p.dataflow = c.dataflow AND p.activity = c.activity
        AND p.indicator = c.indicator AND p.time_period = c.time_period
      WHERE c.nn = k.n AND p.obs_value IS NOT NULL)
SELECT dataflow, activity, indicator, time_period, ruleid, abs(imbalance) <= 1 AS bool_var, imbalance,
  CASE WHEN abs(imbalance) > 1 THEN ruleid END AS errorcode, CASE WHEN abs(imbalance) > 1 THEN 1 END AS errorlevel
FROM e
