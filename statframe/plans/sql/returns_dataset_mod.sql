-- needs: returns_latest
SELECT unit_id, period, CAST(employees % 12 AS BIGINT) AS mod_12, CAST(NULL AS BIGINT) AS mod_0 FROM returns_latest
