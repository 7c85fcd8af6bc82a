-- needs: returns_latest
SELECT unit_id, period, 'turnover' AS measure, CAST(turnover AS DECIMAL(20,2)) AS value FROM returns_latest WHERE turnover IS NOT NULL
UNION ALL
SELECT unit_id, period, 'exports', CAST(exports AS DECIMAL(20,2)) FROM returns_latest WHERE exports IS NOT NULL
UNION ALL
SELECT unit_id, period, 'employees', TRY_CAST(employees AS DECIMAL(20,2)) FROM returns_latest WHERE employees IS NOT NULL
