-- needs: obs_latest
WITH rules AS (SELECT DISTINCT rule_id, parent_code, child_code, sign FROM hierarchy_rules WHERE ruleset = 'HR_AREA'),
kids AS (SELECT rule_id, count(*) AS n FROM rules GROUP BY rule_id),
b AS (SELECT dataflow, activity, indicator, time_period, ref_area AS code, obs_value AS val FROM obs_latest WHERE ref_area IN ('M1A','M1B','M1C','M2A','M2B','M2C','M3A','M3B','M3C','M4A','M4B','M4C', 'XTR')),
l1 AS (SELECT v.dataflow, v.activity, v.indicator, v.time_period, r.parent_code AS code, sum(r.sign * v.val) AS val
      FROM b v JOIN rules r ON v.code = r.child_code JOIN kids k ON r.rule_id = k.rule_id
      GROUP BY v.dataflow, v.activity, v.indicator, v.time_period, r.parent_code HAVING count(v.val) = max(k.n)),
l2 AS (SELECT v.dataflow, v.activity, v.indicator, v.time_period, r.parent_code AS code, sum(r.sign * v.val) AS val
      FROM (SELECT * FROM b WHERE code NOT IN (SELECT DISTINCT parent_code FROM rules) UNION ALL SELECT * FROM l1) v JOIN rules r ON v.code = r.child_code JOIN kids k ON r.rule_id = k.rule_id
      GROUP BY v.dataflow, v.activity, v.indicator, v.time_period, r.parent_code HAVING count(v.val) = max(k.n)),
l3 AS (SELECT v.dataflow, v.activity, v.indicator, v.time_period, r.parent_code AS code, sum(r.sign * v.val) AS val
      FROM (SELECT * FROM b WHERE code NOT IN (SELECT DISTINCT parent_code FROM rules) UNION ALL SELECT * FROM l2) v JOIN rules r ON v.code = r.child_code JOIN kids k ON r.rule_id = k.rule_id
      GROUP BY v.dataflow, v.activity, v.indicator, v.time_period, r.parent_code HAVING count(v.val) = max(k.n))
SELECT dataflow, code AS ref_area, activity, indicator, time_period, val AS obs_value FROM l3
