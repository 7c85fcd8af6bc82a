-- needs: returns_typed
WITH d AS (SELECT DISTINCT * FROM returns_typed WHERE received_at IS NOT NULL),
w AS (SELECT region_code, CAST(date_trunc('week', received_at) AS DATE) AS monday, count(*) AS n, count(DISTINCT CAST(received_at AS DATE)) AS days FROM d GROUP BY ALL),
span AS (SELECT CAST(unnest(generate_series(CAST(min(monday) AS TIMESTAMP), CAST(max(monday) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS monday FROM w),
grid AS (SELECT region_code, monday FROM (SELECT DISTINCT region_code FROM w) CROSS JOIN span),
filled AS (SELECT g.region_code, g.monday, coalesce(n, 0) AS n, 7 - coalesce(days, 0) AS empty FROM grid g LEFT JOIN w ON g.monday = w.monday AND g.region_code IS NOT DISTINCT FROM w.region_code)
SELECT region_code, strftime(monday, '%G-W%V') AS week, n AS n_returns, CAST(empty AS INTEGER) AS n_empty_days,
       lag(n) OVER p AS prev_week, lag(n, 52) OVER p AS year_ago
FROM filled WINDOW p AS (PARTITION BY region_code ORDER BY monday)
