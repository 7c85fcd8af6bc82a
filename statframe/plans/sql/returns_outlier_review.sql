-- needs: returns_register_inner
WITH r AS (
  SELECT unit_id, period, upper(substr(activity_code, 1, 1)) AS section, turnover,
         lag(turnover) OVER (PARTITION BY unit_id ORDER BY period) AS previous
  FROM returns_register_inner WHERE turnover > 0),
c AS (SELECT *, ln(CAST(turnover AS DOUBLE) / CAST(previous AS DOUBLE)) AS change FROM r WHERE previous IS NOT NULL),
q AS (SELECT section, period, quantile_cont(change, 0.25) AS q1, quantile_cont(change, 0.75) AS q3 FROM c GROUP BY ALL)
SELECT c.* FROM c JOIN q ON c.section IS NOT DISTINCT FROM q.section AND c.period = q.period
WHERE change < q1 - 3 * (q3 - q1) OR change > q3 + 3 * (q3 - q1)
