-- needs: returns_typed
WITH x AS (SELECT t.return_id,
  EXISTS (SELECT 1 FROM code_items c WHERE c.codelist = 'CL_AREA' AND c.code = t.region_code AND c.valid_from <= make_date(CAST(substr(t.period, 1, 4) AS INTEGER), (CAST(substr(t.period, 6, 1) AS INTEGER) - 1) * 3 + 1, 1)
          AND (c.valid_to IS NULL OR c.valid_to >= last_day(make_date(CAST(substr(t.period, 1, 4) AS INTEGER), CAST(substr(t.period, 6, 1) AS INTEGER) * 3, 1)))) AS region_ok,
  EXISTS (SELECT 1 FROM code_items c WHERE c.codelist = 'CL_ACTIVITY' AND c.code = t.activity_code AND c.valid_from <= make_date(CAST(substr(t.period, 1, 4) AS INTEGER), (CAST(substr(t.period, 6, 1) AS INTEGER) - 1) * 3 + 1, 1)
          AND (c.valid_to IS NULL OR c.valid_to >= last_day(make_date(CAST(substr(t.period, 1, 4) AS INTEGER), CAST(substr(t.period, 6, 1) AS INTEGER) * 3, 1)))) AS activity_ok
  FROM returns_typed t WHERE t.period IS NOT NULL)
SELECT return_id, region_ok, activity_ok FROM x WHERE NOT region_ok OR NOT activity_ok
