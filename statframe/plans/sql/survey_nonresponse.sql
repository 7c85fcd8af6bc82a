-- needs: survey_frame_units, returns_latest
SELECT f.unit_id, f.period, r.region_code, r.size_class
FROM survey_frame_units f JOIN business_register r ON r.unit_id = f.unit_id
WHERE NOT EXISTS (SELECT 1 FROM returns_latest l WHERE l.unit_id = f.unit_id AND l.period = f.period)
