SELECT
  return_id,
  CASE WHEN regexp_matches(trim(unit_id), '^[0-9]+$') THEN TRY_CAST(trim(unit_id) AS BIGINT) END AS unit_id,
  reporter_id,
  CASE WHEN regexp_matches(regexp_replace(upper(trim(period)), '[- ]', '', 'g'), '^[0-9]{4}Q[1-4]$')
       THEN regexp_replace(upper(trim(period)), '[- ]', '', 'g') END AS period,
  NULLIF(upper(trim(region_code)), '') AS region_code,
  NULLIF(upper(trim(activity_code)), '') AS activity_code,
  CASE WHEN regexp_matches(trim(turnover), '^-?[0-9]+([.][0-9]{1,2})?$') THEN TRY_CAST(trim(turnover) AS DECIMAL(20,2)) END AS turnover,
  CASE WHEN regexp_matches(trim(exports), '^-?[0-9]+([.][0-9]{1,2})?$') THEN TRY_CAST(trim(exports) AS DECIMAL(20,2)) END AS exports,
  CASE WHEN regexp_matches(trim(employees), '^-?[0-9]+$') THEN TRY_CAST(trim(employees) AS BIGINT) END AS employees,
  CASE WHEN lower(trim(active_flag)) IN ('true', '1') THEN TRUE
       WHEN lower(trim(active_flag)) IN ('false', '0') THEN FALSE END AS active,
  CASE WHEN regexp_matches(trim(received_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
       THEN TRY_CAST(replace(trim(received_at), 'T', ' ') AS TIMESTAMP) END AS received_at,
  comment
FROM unit_returns
