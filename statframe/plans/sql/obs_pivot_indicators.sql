-- needs: obs_latest
SELECT dataflow, ref_area, activity, time_period,
  max(CASE WHEN indicator = 'TURN' THEN obs_value END) AS "TURN",
  max(CASE WHEN indicator = 'DOM' THEN obs_value END) AS "DOM",
  max(CASE WHEN indicator = 'EXP' THEN obs_value END) AS "EXP",
  max(CASE WHEN indicator = 'OTH' THEN obs_value END) AS "OTH",
  max(CASE WHEN indicator = 'EMP' THEN obs_value END) AS "EMP"
FROM obs_latest GROUP BY dataflow, ref_area, activity, time_period
