-- needs: obs_latest
SELECT dataflow, ref_area, activity, indicator, time_period,
  obs_value / NULLIF(sum(obs_value) OVER (PARTITION BY dataflow, activity, indicator, time_period), 0) AS share
FROM obs_latest WHERE ref_area IN ('M1A','M1B','M1C','M2A','M2B','M2C','M3A','M3B','M3C','M4A','M4B','M4C')
