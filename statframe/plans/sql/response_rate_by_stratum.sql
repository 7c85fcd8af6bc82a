-- needs: survey_frame_units, returns_latest
WITH f AS (SELECT f.unit_id, f.period, r.region_code, r.size_class,
             EXISTS (SELECT 1 FROM returns_latest l WHERE l.unit_id = f.unit_id AND l.period = f.period AND l.turnover IS NOT NULL) AS resp
           FROM survey_frame_units f JOIN business_register r ON r.unit_id = f.unit_id)
SELECT region_code, size_class, period, count(*) AS n_frame, sum(CASE WHEN resp THEN 1 ELSE 0 END) AS n_responding,
       CAST(sum(CASE WHEN resp THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS rate
FROM f GROUP BY region_code, size_class, period
