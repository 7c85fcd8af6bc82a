WITH o AS (SELECT o_orderstatus AS s, CAST(o_orderdate AS DATE) AS d, o_totalprice AS v FROM orders WHERE o_orderdate IS NOT NULL),
span AS (SELECT s, min(d) AS low, max(d) AS high FROM o GROUP BY s),
f(freq, unit) AS (VALUES ('D', 'day'), ('W', 'week'), ('M', 'month'), ('Q', 'quarter'), ('A', 'year')),
-- every period by its first day, from all days between the first and the last order
grid AS (SELECT DISTINCT s, freq, unit, CAST(date_trunc(unit, d) AS DATE) AS p FROM (SELECT s, unnest(range(low, high + 1, INTERVAL 1 DAY)) AS d FROM span), f),
sums AS (SELECT s, freq, CAST(date_trunc(unit, d) AS DATE) AS p, sum(v) AS value FROM o, f GROUP BY ALL),
r AS (SELECT g.s, g.freq, g.p, x.value, CASE WHEN g.freq = 'W' THEN isoyear(g.p) ELSE year(g.p) END AS y
      FROM grid g LEFT JOIN sums x ON g.s IS NOT DISTINCT FROM x.s AND g.freq = x.freq AND g.p = x.p)
SELECT s AS o_orderstatus, freq,
  CASE freq WHEN 'D' THEN strftime(p, '%Y-%m-%d') WHEN 'W' THEN strftime(p, '%G-W%V') WHEN 'M' THEN strftime(p, '%Y-%m')
    WHEN 'Q' THEN year(p) || '-Q' || quarter(p) ELSE CAST(year(p) AS VARCHAR) END AS time_period,
  value, lag(value) OVER (PARTITION BY s, freq ORDER BY p) AS previous, sum(value) OVER (PARTITION BY s, freq, y ORDER BY p) AS year_to_date
FROM r
