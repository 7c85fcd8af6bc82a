WITH d AS (SELECT DISTINCT series_key, time_period, dataflow, vintage, obs_value FROM series_obs),
f AS (SELECT dataflow, CAST(vintage AS DATE) AS release_date,
        row_number() OVER w > 1 AS revised,
        row_number() OVER w > 1 AND (obs_value IS DISTINCT FROM lag(obs_value) OVER w) AS changed
      FROM d WINDOW w AS (PARTITION BY series_key, time_period ORDER BY vintage))
SELECT dataflow, release_date, sum(CASE WHEN revised THEN 0 ELSE 1 END) AS n_new,
       sum(CASE WHEN revised THEN 1 ELSE 0 END) AS n_revised, sum(CASE WHEN changed THEN 1 ELSE 0 END) AS n_changed
FROM f GROUP BY dataflow, release_date
