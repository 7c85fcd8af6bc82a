-- needs: obs_latest
SELECT series_key, time_period,
  first_value(obs_value) OVER w AS first_value, last_value(obs_value) OVER w AS last_value
FROM obs_latest WINDOW w AS (PARTITION BY series_key ORDER BY (CAST(substr(time_period, 1, 4) AS INTEGER) * 12 + CASE
    WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN (CAST(substr(time_period, 7, 1) AS INTEGER) - 1) * 3
    WHEN regexp_matches(time_period, '^[0-9]{4}-[0-9]{2}$') THEN CAST(substr(time_period, 6, 2) AS INTEGER) - 1
    ELSE 0 END) ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
