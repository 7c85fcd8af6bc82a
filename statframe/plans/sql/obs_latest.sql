SELECT series_key, dataflow, freq, ref_area, activity, indicator, time_period, obs_value, obs_status, conf_status, unit_mult, vintage
FROM (
  SELECT *, row_number() OVER (PARTITION BY series_key, time_period ORDER BY vintage DESC) AS rn FROM series_obs
) WHERE rn = 1
