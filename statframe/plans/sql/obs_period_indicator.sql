SELECT series_key, time_period, freq, pf AS period_freq, coalesce(pf = freq, FALSE) AS freq_ok
FROM (SELECT DISTINCT series_key, time_period, freq,
        CASE WHEN regexp_matches(time_period, '^[0-9]{4}$') THEN 'A'
             WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN 'Q'
             WHEN regexp_matches(time_period, '^[0-9]{4}-(0[1-9]|1[0-2])$') THEN 'M' END AS pf
      FROM series_obs)
