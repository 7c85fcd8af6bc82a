-- needs: returns_typed
SELECT unit_id, period, count(DISTINCT return_id) AS n_returns, count(*) AS n_rows
FROM returns_typed GROUP BY unit_id, period
HAVING unit_id IS NULL OR period IS NULL OR count(DISTINCT return_id) >= 2
