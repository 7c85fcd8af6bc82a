-- needs: returns_latest
WITH v AS (SELECT unit_id, period, 'R1' AS ruleid, turnover >= 0 AS bool_var, 'E_NEG_TURNOVER' AS code, 1 AS lvl, turnover, exports, employees FROM returns_latest
UNION ALL
SELECT unit_id, period, 'R2' AS ruleid, exports <= turnover AS bool_var, 'E_EXPORTS_GT_TURNOVER' AS code, 1 AS lvl, turnover, exports, employees FROM returns_latest
UNION ALL
SELECT unit_id, period, 'R3' AS ruleid, CASE WHEN employees >= 250 IS NULL THEN NULL WHEN NOT (employees >= 250) THEN TRUE ELSE turnover >= 1000000 END AS bool_var, 'W_SMALL_TURNOVER' AS code, 2 AS lvl, turnover, exports, employees FROM returns_latest
UNION ALL
SELECT unit_id, period, 'R4' AS ruleid, CASE WHEN active = FALSE IS NULL THEN NULL WHEN NOT (active = FALSE) THEN TRUE ELSE turnover = 0 END AS bool_var, 'W_INACTIVE_TURNOVER' AS code, 2 AS lvl, turnover, exports, employees FROM returns_latest)
SELECT unit_id, period, ruleid, bool_var, CASE WHEN NOT bool_var THEN code END AS errorcode,
       CAST(CASE WHEN NOT bool_var THEN lvl END AS INTEGER) AS errorlevel
FROM v
