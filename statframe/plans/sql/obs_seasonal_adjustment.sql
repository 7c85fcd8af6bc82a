-- needs: obs_latest
WITH o AS (
  SELECT series_key, time_period, obs_value AS v, CASE freq WHEN 'Q' THEN 4 ELSE 12 END AS s,
    CAST(substr(time_period, 1, 4) AS INT) * CASE freq WHEN 'Q' THEN 4 ELSE 12 END
      + CAST(CASE freq WHEN 'Q' THEN right(time_period, 1) ELSE right(time_period, 2) END AS INT) - 1 AS n
  FROM obs_latest WHERE freq IN ('Q', 'M')),
t AS (
  SELECT a.series_key, a.n, sum(b.v / a.s * CASE WHEN abs(b.n - a.n) = a.s / 2 THEN 0.5 ELSE 1 END) AS trend
  FROM o a JOIN o b ON a.series_key = b.series_key AND abs(b.n - a.n) <= a.s / 2
  GROUP BY a.series_key, a.n, a.s HAVING count(b.v) = a.s + 1),
f AS (SELECT o.series_key, o.s, o.n % o.s AS season, avg(CASE WHEN trend <> 0 THEN v / trend END) AS raw FROM o LEFT JOIN t USING (series_key, n) GROUP BY ALL),
m AS (SELECT series_key, CASE WHEN count(raw) = any_value(s) THEN avg(raw) END AS mean FROM f GROUP BY series_key),
x AS (SELECT o.*, f.raw / nullif(m.mean, 0) AS factor FROM o JOIN f ON f.series_key = o.series_key AND f.season = o.n % o.s JOIN m ON m.series_key = o.series_key)
SELECT series_key, time_period, factor, v / nullif(factor, 0) AS adjusted FROM x
