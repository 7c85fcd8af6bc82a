WITH sale AS (
  SELECT p_brand AS brand, p_partkey AS part, year(o_orderdate) || '-Q' || quarter(o_orderdate) AS q, l_quantity AS n, l_extendedprice * (1 - l_discount) AS v
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey WHERE o_orderdate IS NOT NULL),
p AS (SELECT brand, part, q, sum(v) AS v, sum(v) / sum(n) AS price FROM sale WHERE n > 0 AND v > 0 GROUP BY ALL),
both_sold AS (
  SELECT a.brand, a.q AS a, b.q AS b, ln(b.price / a.price) AS change,
    a.v / sum(a.v) OVER w AS share_a, b.v / sum(b.v) OVER w AS share_b
  FROM p a JOIN p b ON a.part = b.part WINDOW w AS (PARTITION BY a.brand, a.q, b.q)),
link AS (SELECT brand, a, b, sum((share_a + share_b) / 2 * change) AS l FROM both_sold GROUP BY ALL),
quarters AS (SELECT DISTINCT brand, q FROM p),
first_one AS (SELECT brand, min(q) AS f FROM p GROUP BY brand),
way AS (
  SELECT x.brand, y.b AS t, avg(x.l + y.l) AS m
  FROM first_one o JOIN link x ON o.brand IS NOT DISTINCT FROM x.brand AND x.a = o.f
  JOIN link y ON x.brand IS NOT DISTINCT FROM y.brand AND x.b = y.a GROUP BY ALL)
SELECT u.brand AS p_brand, u.q AS period, 100 * exp(m) AS price_index
FROM quarters u LEFT JOIN way ON u.brand IS NOT DISTINCT FROM way.brand AND u.q = way.t
