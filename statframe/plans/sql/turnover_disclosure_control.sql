-- needs: returns_register_inner
WITH e AS (
  SELECT region_code, upper(substr(activity_code, 1, 1)) AS section, period, enterprise_id, sum(turnover) AS t
  FROM returns_register_inner WHERE turnover IS NOT NULL GROUP BY ALL),
c AS (SELECT region_code, section, period, count(*) AS n, sum(t) AS total, count(*) < 3 OR max(t) > 0.8 * sum(t) AS risky FROM e GROUP BY ALL),
b AS (
  SELECT *, count(*) FILTER (risky) OVER w AS n_risky, count(*) FILTER (NOT risky) OVER (w ORDER BY risky, total, region_code NULLS FIRST ROWS UNBOUNDED PRECEDING) AS nth
  FROM c WINDOW w AS (PARTITION BY section, period, substr(region_code, 1, 2))),
s AS (SELECT *, CASE WHEN risky THEN 'primary' WHEN n_risky = 1 AND nth = 1 THEN 'secondary' ELSE 'open' END AS status FROM b)
SELECT region_code, section, period, n AS n_enterprises, status, CASE WHEN status = 'open' THEN CAST(total AS DECIMAL(38,2)) END AS total FROM s
