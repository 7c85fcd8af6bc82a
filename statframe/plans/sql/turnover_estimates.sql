-- needs: survey_frame_units, returns_latest
WITH f AS (
  SELECT upper(substr(r.activity_code, 1, 1)) AS section, r.size_class, f.period, CAST(l.turnover AS DOUBLE) AS t
  FROM survey_frame_units f JOIN business_register r USING (unit_id) LEFT JOIN returns_latest l USING (unit_id, period)),
s AS (SELECT section, size_class, period, count(*) AS total, count(t) AS n, avg(t) AS m, var_samp(t) AS v FROM f GROUP BY ALL)
SELECT section, period, CAST(sum(total) AS BIGINT) AS n_frame, CAST(sum(n) AS BIGINT) AS n_responding,
  CAST(coalesce(sum(total) FILTER (n = 0), 0) AS BIGINT) AS n_uncovered, sum(total * m) FILTER (n > 0) AS estimate,
  CASE WHEN min(n) > 1 THEN sqrt(sum(CAST(total AS DOUBLE) * (total - n) * v / greatest(n, 1))) END AS std_error
FROM s GROUP BY section, period
