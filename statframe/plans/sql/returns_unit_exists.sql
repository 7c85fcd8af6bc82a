-- needs: returns_latest
SELECT l.unit_id, l.period, EXISTS (SELECT 1 FROM business_register r WHERE r.unit_id = l.unit_id) AS bool_var
FROM returns_latest l
