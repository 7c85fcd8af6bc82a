SELECT 'unit_returns' AS name, 12 AS n_columns, (SELECT count(*) FROM unit_returns) AS n_rows
UNION ALL SELECT 'business_register', 11, (SELECT count(*) FROM business_register)
UNION ALL SELECT 'register_changes', 10, (SELECT count(*) FROM register_changes)
UNION ALL SELECT 'series_obs', 12, (SELECT count(*) FROM series_obs)
UNION ALL SELECT 'code_items', 6, (SELECT count(*) FROM code_items)
UNION ALL SELECT 'hierarchy_rules', 5, (SELECT count(*) FROM hierarchy_rules)
