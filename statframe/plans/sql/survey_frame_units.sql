WITH q AS (SELECT y, n, make_date(y, (n - 1) * 3 + 1, 1) AS qs, last_day(make_date(y, n * 3, 1)) AS qe
           FROM range(2019, 2025) t1(y), range(1, 5) t2(n))
SELECT r.unit_id, CAST(q.y AS VARCHAR) || 'Q' || CAST(q.n AS VARCHAR) AS period
FROM business_register r, q
WHERE r.birth_date <= q.qe AND (r.death_date IS NULL OR r.death_date >= q.qs)
