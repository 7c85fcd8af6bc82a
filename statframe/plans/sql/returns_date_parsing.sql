-- needs: returns_typed
SELECT t.return_id, make_date(CAST(substr(t.period, 1, 4) AS INTEGER), (CAST(substr(t.period, 6, 1) AS INTEGER) - 1) * 3 + 1, 1) AS period_start, last_day(make_date(CAST(substr(t.period, 1, 4) AS INTEGER), CAST(substr(t.period, 6, 1) AS INTEGER) * 3, 1)) AS period_end, CAST(t.received_at AS DATE) AS received_date,
  CAST(date_diff('day', last_day(make_date(CAST(substr(t.period, 1, 4) AS INTEGER), CAST(substr(t.period, 6, 1) AS INTEGER) * 3, 1)), CAST(t.received_at AS DATE)) AS INTEGER) AS days_after,
  strftime(make_date(CAST(substr(t.period, 1, 4) AS INTEGER), (CAST(substr(t.period, 6, 1) AS INTEGER) - 1) * 3 + 1, 1), '%Y-%m') AS start_text
FROM returns_typed t WHERE t.period IS NOT NULL
