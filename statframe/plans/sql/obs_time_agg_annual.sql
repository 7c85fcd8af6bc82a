-- needs: obs_latest
SELECT series_key, CAST(substr(time_period, 1, 4) AS INTEGER) AS year, sum(obs_value) AS annual_value, count(obs_value) AS n_periods
FROM obs_latest WHERE freq IN ('Q', 'M') GROUP BY series_key, CAST(substr(time_period, 1, 4) AS INTEGER)
