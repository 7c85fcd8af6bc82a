SELECT return_id,
  NULLIF(upper(trim(region_code)), '') AS region_norm,
  substr(NULLIF(upper(trim(region_code)), ''), 1, 2) AS macro_region,
  NULLIF(substr(upper(trim(activity_code)), 1, 1), '') AS section,
  replace(upper(trim(period)), '-', '') AS period_norm,
  CAST(length(trim(activity_code)) AS INTEGER) AS activity_len
FROM unit_returns
