-- needs: survey_frame_units, returns_latest
WITH rep AS (SELECT unit_id, period, turnover FROM returns_latest WHERE turnover IS NOT NULL),
x AS (SELECT f.unit_id, f.period, o.turnover AS own,
        (SELECT r.turnover FROM rep r WHERE r.unit_id = f.unit_id AND r.period < f.period ORDER BY r.period DESC LIMIT 1) AS prev
      FROM survey_frame_units f LEFT JOIN rep o ON o.unit_id = f.unit_id AND o.period = f.period)
SELECT unit_id, period, CAST(coalesce(own, prev) AS DECIMAL(20,2)) AS turnover,
       CASE WHEN own IS NOT NULL THEN 'R' WHEN prev IS NOT NULL THEN 'I' END AS flag
FROM x
