SELECT return_id,
  regexp_matches(trim(unit_id), '^[0-9]{12}$') AS unit_id_ok,
  regexp_matches(period, '^[0-9]{4}Q[1-4]$') AS period_ok,
  CAST(length(comment) AS INTEGER) AS comment_chars,
  CAST(CASE WHEN comment IS NULL THEN NULL
            WHEN strpos(comment, ';') = 0 THEN 0
            WHEN strpos(substr(comment, strpos(comment, ';') + 1), ';') = 0 THEN 0
            ELSE strpos(comment, ';') + strpos(substr(comment, strpos(comment, ';') + 1), ';') END AS INTEGER) AS second_semicolon
FROM unit_returns
