-- needs: returns_latest
WITH a AS (SELECT unit_id, turnover, employees FROM returns_latest WHERE period = '2023Q4'),
     b AS (SELECT unit_id, turnover, employees FROM returns_latest WHERE period = '2024Q1')
SELECT * FROM a WHERE unit_id NOT IN (SELECT unit_id FROM b)
