WITH d AS (SELECT DISTINCT series_key, time_period, vintage, obs_value FROM series_obs),
r AS (SELECT series_key, time_period,
        max(CASE WHEN rn_first = 1 THEN obs_value END) AS first_value,
        max(CASE WHEN rn_last = 1 THEN obs_value END) AS latest_value,
        count(DISTINCT vintage) AS n_vintages
      FROM (SELECT *, row_number() OVER (PARTITION BY series_key, time_period ORDER BY vintage) AS rn_first,
                      row_number() OVER (PARTITION BY series_key, time_period ORDER BY vintage DESC) AS rn_last FROM d)
      GROUP BY series_key, time_period)
SELECT series_key, time_period, first_value, latest_value, n_vintages, latest_value - first_value AS revision,
       (latest_value - first_value) / NULLIF(first_value, 0) AS rel_revision
FROM r
