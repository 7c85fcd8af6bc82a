-- needs: returns_latest
SELECT l.unit_id, l.period, l.turnover, l.employees, r.employees AS reg_employees,
       r.region_code, r.activity_code, r.size_class, r.enterprise_id
FROM returns_latest l JOIN business_register r ON l.unit_id = r.unit_id
