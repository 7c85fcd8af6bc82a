-- needs: obs_latest
WITH t AS (SELECT series_key, freq, time_period, obs_value, (CAST(substr(time_period, 1, 4) AS INTEGER) * 12 + CASE
    WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN (CAST(substr(time_period, 7, 1) AS INTEGER) - 1) * 3
    WHEN regexp_matches(time_period, '^[0-9]{4}-[0-9]{2}$') THEN CAST(substr(time_period, 6, 2) AS INTEGER) - 1
    ELSE 0 END) AS m FROM obs_latest),
f AS (SELECT freq, min(m) AS lo, max(m) AS hi FROM t GROUP BY freq),
s AS (SELECT DISTINCT series_key, freq FROM t),
g AS (SELECT s.series_key, s.freq, unnest(generate_series(f.lo, f.hi, CASE s.freq WHEN 'A' THEN 12 WHEN 'Q' THEN 3 ELSE 1 END)) AS m FROM s JOIN f ON s.freq = f.freq)
SELECT g.series_key, CASE g.freq WHEN 'A' THEN CAST(CAST(floor(g.m / 12) AS INTEGER) AS VARCHAR)
      WHEN 'Q' THEN CAST(CAST(floor(g.m / 12) AS INTEGER) AS VARCHAR) || '-Q' || CAST(CAST((g.m % 12) / 3 AS INTEGER) + 1 AS VARCHAR)
      ELSE CAST(CAST(floor(g.m / 12) AS INTEGER) AS VARCHAR) || '-' || lpad(CAST(CAST(g.m % 12 AS INTEGER) + 1 AS VARCHAR), 2, '0') END AS time_period, t.obs_value
FROM g LEFT JOIN t ON t.series_key = g.series_key AND t.m = g.m
