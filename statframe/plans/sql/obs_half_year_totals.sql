-- needs: obs_latest
SELECT series_key,
  substr(time_period, 1, 4) || '-S' || CASE
    WHEN freq = 'Q' AND CAST(substr(time_period, 7, 1) AS INTEGER) <= 2 THEN '1'
    WHEN freq = 'Q' THEN '2'
    WHEN CAST(substr(time_period, 6, 2) AS INTEGER) <= 6 THEN '1'
    ELSE '2' END AS time_period,
  sum(obs_value) AS obs_value
FROM obs_latest WHERE freq IN ('Q', 'M')
GROUP BY 1, 2
