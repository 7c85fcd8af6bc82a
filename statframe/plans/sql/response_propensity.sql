-- needs: survey_frame_units, returns_latest
WITH u AS (
  SELECT f.unit_id, CAST(count(*) AS DOUBLE) AS n, CAST(count(l.turnover) AS DOUBLE) AS h
  FROM survey_frame_units f LEFT JOIN returns_latest l USING (unit_id, period) WHERE f.period < '2024Q1' GROUP BY f.unit_id),
m AS (SELECT sum(h) / sum(n) AS mean FROM u),
s AS (SELECT mean, (sum(n * (h / n - mean) ** 2) - (count(*) - 1) * mean * (1 - mean)) / (sum(n) - sum(n * n) / sum(n)) AS spread FROM u, m GROUP BY mean),
k AS (SELECT mean, CASE WHEN spread > 0 THEN greatest(1, mean * (1 - mean) / spread - 1) ELSE 1e9 END AS k FROM s)
SELECT f.unit_id, f.period, (coalesce(h, 0) + mean * k) / (coalesce(n, 0) + k) AS probability
FROM survey_frame_units f LEFT JOIN u USING (unit_id), k WHERE f.period >= '2024Q1'
