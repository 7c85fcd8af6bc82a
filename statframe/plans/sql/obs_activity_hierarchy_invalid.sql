-- needs: obs_latest
WITH rules AS (SELECT DISTINCT rule_id, parent_code, child_code, sign FROM hierarchy_rules WHERE ruleset = 'HR_ACTIVITY'),
parents AS (SELECT DISTINCT rule_id, parent_code FROM rules),
m AS (SELECT o.dataflow, o.ref_area, o.indicator, o.time_period, r.rule_id, FALSE AS is_parent, r.sign, o.obs_value
      FROM obs_latest o JOIN rules r ON o.activity = r.child_code
      UNION ALL
      SELECT o.dataflow, o.ref_area, o.indicator, o.time_period, p.rule_id, TRUE, 1, o.obs_value
      FROM obs_latest o JOIN parents p ON o.activity = p.parent_code),
g AS (SELECT dataflow, ref_area, indicator, time_period, rule_id, count(obs_value) AS nn, count(*) - count(obs_value) AS n_null,
        coalesce(sum(CASE WHEN is_parent THEN obs_value END), 0) - coalesce(sum(CASE WHEN NOT is_parent THEN sign * obs_value END), 0) AS imb
      FROM m GROUP BY dataflow, ref_area, indicator, time_period, rule_id),
e AS (SELECT dataflow, ref_area, indicator, time_period, rule_id AS ruleid, CASE WHEN n_null > 0 THEN NULL ELSE imb END AS imbalance
      FROM g WHERE nn > 0)
SELECT dataflow, ref_area, indicator, time_period, ruleid, imbalance, ruleid AS errorcode, 1 AS errorlevel
FROM e WHERE abs(imbalance) > 1
