-- needs: returns_typed
SELECT return_id, coalesce(exports, CAST(0 AS DECIMAL(20,2))) AS exports_or_zero, turnover IS NULL AS turnover_missing,
  CASE WHEN employees BETWEEN 0 AND 9 THEN 'small' WHEN employees BETWEEN 10 AND 249 THEN 'medium'
       WHEN employees >= 250 THEN 'large' END AS size_band,
  CASE WHEN region_code IS NULL THEN NULL ELSE region_code IN ('M1A','M1B','M1C','M2A','M2B','M2C','M3A','M3B','M3C','M4A','M4B','M4C', 'XTR') END AS region_known,
  exports <= turnover AS exports_ok
FROM returns_typed
