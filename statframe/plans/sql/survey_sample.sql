-- needs: survey_frame_units
WITH f AS (
  SELECT r.unit_id, upper(substr(r.activity_code, 1, 1)) AS section, r.size_class, r.employees
  FROM survey_frame_units f JOIN business_register r USING (unit_id) WHERE f.period = '2024Q4'),
s AS (SELECT section, size_class, count(*) AS n, coalesce(stddev_pop(employees), 0) AS s FROM f GROUP BY ALL),
-- each try takes the strata with at least that spread whole; the right one is the smallest that leaves no other share too large
tries AS (SELECT DISTINCT s AS cut FROM s UNION ALL SELECT 1e300),
parts AS (
  SELECT cut, (SELECT ceil(sum(n) / 10) FROM s) - coalesce(sum(n) FILTER (s >= cut), 0) AS remaining,
    sum(n * s) FILTER (s < cut) AS mass, max(s) FILTER (s < cut) AS widest FROM tries, s GROUP BY cut),
best AS (SELECT coalesce(remaining / nullif(mass, 0), 0) AS factor, cut FROM parts
         WHERE coalesce(remaining * widest / nullif(mass, 0), 0) < 1 ORDER BY cut DESC LIMIT 1),
a AS (SELECT section, size_class, n, CAST(least(n, greatest(2, CASE WHEN s >= cut THEN n ELSE round(n * s * factor) END)) AS BIGINT) AS m FROM s, best),
d AS (SELECT *, row_number() OVER (PARTITION BY section, size_class ORDER BY sha256(CAST(unit_id AS VARCHAR))) AS place FROM f)
SELECT d.unit_id, d.section, d.size_class, a.n AS n_frame, a.m AS n_sample, a.n / a.m AS weight
FROM d JOIN a ON d.section IS NOT DISTINCT FROM a.section AND d.size_class IS NOT DISTINCT FROM a.size_class WHERE place <= m
