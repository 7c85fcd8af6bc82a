-- needs: returns_register_inner
SELECT unit_id, period, region_code, turnover, CAST(rank() OVER (PARTITION BY region_code, period ORDER BY turnover DESC) AS INTEGER) AS rank
FROM returns_register_inner WHERE turnover IS NOT NULL AND region_code IS NOT NULL
