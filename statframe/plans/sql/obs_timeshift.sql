-- needs: obs_latest
WITH t AS (SELECT series_key, freq, obs_value, (CAST(substr(time_period, 1, 4) AS INTEGER) * 12 + CASE
    WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN (CAST(substr(time_period, 7, 1) AS INTEGER) - 1) * 3
    WHEN regexp_matches(time_period, '^[0-9]{4}-[0-9]{2}$') THEN CAST(substr(time_period, 6, 2) AS INTEGER) - 1
    ELSE 0 END) + CASE freq WHEN 'A' THEN 12 WHEN 'Q' THEN 3 ELSE 1 END AS m FROM obs_latest)
SELECT series_key, CASE freq WHEN 'A' THEN CAST(CAST(floor(m / 12) AS INTEGER) AS VARCHAR)
      WHEN 'Q' THEN CAST(CAST(floor(m / 12) AS INTEGER) AS VARCHAR) || '-Q' || CAST(CAST((m % 12) / 3 AS INTEGER) + 1 AS VARCHAR)
      ELSE CAST(CAST(floor(m / 12) AS INTEGER) AS VARCHAR) || '-' || lpad(CAST(CAST(m % 12 AS INTEGER) + 1 AS VARCHAR), 2, '0') END AS time_period, obs_value FROM t
