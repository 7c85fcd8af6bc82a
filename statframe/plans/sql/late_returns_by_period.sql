-- needs: returns_typed
WITH d AS (SELECT DISTINCT * FROM returns_typed WHERE period IS NOT NULL AND received_at IS NOT NULL)
SELECT period, count(*) AS n_returns, sum(CASE WHEN date_diff('day', last_day(make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 1) AS INTEGER) * 3, 1)), CAST(received_at AS DATE)) > 30 THEN 1 ELSE 0 END) AS n_late,
       CAST(max(date_diff('day', last_day(make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 1) AS INTEGER) * 3, 1)), CAST(received_at AS DATE))) AS INTEGER) AS max_days_after
FROM d GROUP BY period
