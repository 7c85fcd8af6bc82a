-- needs: returns_latest
SELECT unit_id, period, turnover FROM returns_latest l
WHERE NOT EXISTS (SELECT 1 FROM business_register r WHERE r.unit_id = l.unit_id)
