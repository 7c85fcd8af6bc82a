SELECT unit_id, unit_name AS name, region_code AS activity_code, activity_code AS region_code, employees
FROM business_register
