-- needs: obs_latest
WITH RECURSIVE rules AS (SELECT DISTINCT ruleset, parent_code, child_code, sign FROM hierarchy_rules),
low AS (SELECT DISTINCT ruleset, child_code AS code FROM rules r
        WHERE NOT EXISTS (SELECT 1 FROM rules p WHERE p.ruleset = r.ruleset AND p.parent_code = r.child_code)),
paths AS (
  SELECT ruleset, code AS whole, code AS part, 1 AS sign FROM low
  UNION ALL
  SELECT r.ruleset, r.parent_code, p.part, r.sign * p.sign FROM paths p JOIN rules r ON r.ruleset = p.ruleset AND r.child_code = p.whole),
made AS (SELECT ruleset, whole, part, sum(sign) AS weight FROM paths GROUP BY ALL),
size AS (SELECT ruleset, whole, count(*) AS n FROM made GROUP BY ALL),
cells AS (SELECT dataflow, indicator, time_period, ref_area, activity, obs_value FROM obs_latest
          WHERE ref_area IN (SELECT code FROM low WHERE ruleset = 'HR_AREA') AND activity IN (SELECT code FROM low WHERE ruleset = 'HR_ACTIVITY')),
grid AS (
  SELECT g.*, a.whole AS ref_area, b.whole AS activity, a.n * b.n AS needed
  FROM (SELECT DISTINCT dataflow, indicator, time_period FROM cells) g, size a, size b
  WHERE a.ruleset = 'HR_AREA' AND b.ruleset = 'HR_ACTIVITY'
    AND NOT (a.whole IN (SELECT code FROM low WHERE ruleset = 'HR_AREA') AND b.whole IN (SELECT code FROM low WHERE ruleset = 'HR_ACTIVITY'))),
sums AS (
  SELECT c.dataflow, c.indicator, c.time_period, a.whole AS ref_area, b.whole AS activity, sum(a.weight * b.weight * c.obs_value) AS val, count(c.obs_value) AS n
  FROM cells c JOIN made a ON a.ruleset = 'HR_AREA' AND a.part = c.ref_area JOIN made b ON b.ruleset = 'HR_ACTIVITY' AND b.part = c.activity
  GROUP BY ALL)
SELECT g.dataflow, g.ref_area, g.activity, g.indicator, g.time_period, coalesce(s.val, 0.0) AS value_zero,
       CASE WHEN s.n = g.needed THEN s.val END AS value_null, o.obs_value AS published
FROM grid g
LEFT JOIN sums s USING (dataflow, indicator, time_period, ref_area, activity)
LEFT JOIN obs_latest o USING (dataflow, indicator, time_period, ref_area, activity)
