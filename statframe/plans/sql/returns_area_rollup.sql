-- needs: returns_register_inner
WITH rules AS (SELECT DISTINCT rule_id, parent_code, child_code, sign FROM hierarchy_rules WHERE ruleset = 'HR_AREA'),
kids AS (SELECT rule_id, count(*) AS n FROM rules GROUP BY rule_id),
b AS (SELECT period, region_code AS code, sum(turnover) AS val FROM returns_register_inner WHERE region_code IN ('M1A','M1B','M1C','M2A','M2B','M2C','M3A','M3B','M3C','M4A','M4B','M4C', 'XTR') AND turnover IS NOT NULL GROUP BY period, region_code),
l1 AS (SELECT v.period, r.parent_code AS code, CASE WHEN count(*) > count(v.val) THEN NULL ELSE sum(r.sign * v.val) END AS val
      FROM b v JOIN rules r ON v.code = r.child_code JOIN kids k ON r.rule_id = k.rule_id
      GROUP BY v.period, r.parent_code HAVING count(*) > 0),
l2 AS (SELECT v.period, r.parent_code AS code, CASE WHEN count(*) > count(v.val) THEN NULL ELSE sum(r.sign * v.val) END AS val
      FROM (SELECT * FROM b WHERE code NOT IN (SELECT DISTINCT parent_code FROM rules) UNION ALL SELECT * FROM l1) v JOIN rules r ON v.code = r.child_code JOIN kids k ON r.rule_id = k.rule_id
      GROUP BY v.period, r.parent_code HAVING count(*) > 0),
l3 AS (SELECT v.period, r.parent_code AS code, CASE WHEN count(*) > count(v.val) THEN NULL ELSE sum(r.sign * v.val) END AS val
      FROM (SELECT * FROM b WHERE code NOT IN (SELECT DISTINCT parent_code FROM rules) UNION ALL SELECT * FROM l2) v JOIN rules r ON v.code = r.child_code JOIN kids k ON r.rule_id = k.rule_id
      GROUP BY v.period, r.parent_code HAVING count(*) > 0)
SELECT code AS region_code, period, CAST(val AS DECIMAL(38,2)) AS turnover FROM l3
