-- needs: obs_latest
WITH rules AS (SELECT DISTINCT rule_id, parent_code, child_code, sign FROM hierarchy_rules WHERE ruleset = 'HR_AREA'),
codes AS (SELECT parent_code AS code FROM rules UNION SELECT child_code FROM rules),
o AS (SELECT * FROM obs_latest WHERE ref_area IN (SELECT code FROM codes)),
groups AS (SELECT DISTINCT dataflow, activity, indicator, time_period FROM obs_latest),
parents AS (SELECT DISTINCT rule_id, parent_code FROM rules),
m AS (SELECT o.dataflow, o.activity, o.indicator, o.time_period, r.rule_id, FALSE AS is_parent, r.sign, o.obs_value
      FROM o JOIN rules r ON o.ref_area = r.child_code
      UNION ALL
      SELECT o.dataflow, o.activity, o.indicator, o.time_period, p.rule_id, TRUE, 1, o.obs_value
      FROM o JOIN parents p ON o.ref_area = p.parent_code),
g AS (SELECT dataflow, activity, indicator, time_period, rule_id, count(*) - count(obs_value) AS n_null,
        coalesce(sum(CASE WHEN is_parent THEN obs_value END), 0) - coalesce(sum(CASE WHEN NOT is_parent THEN sign * obs_value END), 0) AS imb
      FROM m GROUP BY dataflow, activity, indicator, time_period, rule_id),
e AS (SELECT gr.dataflow, gr.activity, gr.indicator, gr.time_period, p.rule_id AS ruleid,
        CASE WHEN g.rule_id IS NULL THEN 0.0 WHEN g.n_null > 0 THEN NULL ELSE g.imb END AS imbalance
      FROM groups gr CROSS JOIN parents p
      LEFT JOIN g ON g.dataflow = gr.dataflow AND g.activity = gr.activity AND g.indicator = gr.indicator
        AND g.time_period = gr.time_period AND g.rule_id = p.rule_id)
SELECT dataflow, activity, indicator, time_period, ruleid, abs(imbalance) <= 1 AS bool_var, imbalance,
  CASE WHEN abs(imbalance) > 1 THEN ruleid END AS errorcode, CASE WHEN abs(imbalance) > 1 THEN 1 END AS errorlevel
FROM e
