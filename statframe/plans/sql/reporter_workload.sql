-- needs: returns_typed
WITH d AS (SELECT DISTINCT * FROM returns_typed)
SELECT reporter_id, count(*) AS n_returns, count(DISTINCT unit_id) AS n_units,
       CAST(sum(CASE WHEN period IS NOT NULL AND received_at IS NOT NULL AND date_diff('day', last_day(make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 1) AS INTEGER) * 3, 1)), CAST(received_at AS DATE)) > 30 THEN 1 ELSE 0 END) AS DOUBLE)
         / NULLIF(sum(CASE WHEN period IS NOT NULL AND received_at IS NOT NULL THEN 1 ELSE 0 END), 0) AS late_share
FROM d GROUP BY reporter_id
