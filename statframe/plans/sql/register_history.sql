WITH c AS (SELECT DISTINCT * FROM register_changes),
born AS (SELECT unit_id, min((changed_at, change_id)) AS first FROM c WHERE op = 'I' GROUP BY unit_id),
a AS (
  SELECT c.* FROM c LEFT JOIN born b USING (unit_id)
  WHERE unit_id IN (SELECT unit_id FROM business_register) OR (c.changed_at, c.change_id) >= b.first),
e AS (
  SELECT unit_id, NULL::TIMESTAMP AS moment, -1 AS id, unit_name, region_code, activity_code, size_class, employees, death_date FROM business_register
  UNION ALL
  SELECT unit_id, changed_at, change_id, CASE WHEN op <> 'D' THEN unit_name END, CASE WHEN op <> 'D' THEN region_code END, CASE WHEN op <> 'D' THEN activity_code END,
    CASE WHEN op <> 'D' THEN size_class END, CASE WHEN op <> 'D' THEN employees END, death_date FROM a),
s AS (
  SELECT unit_id, moment, id,
    last_value(unit_name IGNORE NULLS) OVER w AS unit_name, last_value(region_code IGNORE NULLS) OVER w AS region_code,
    last_value(activity_code IGNORE NULLS) OVER w AS activity_code, last_value(size_class IGNORE NULLS) OVER w AS size_class,
    last_value(employees IGNORE NULLS) OVER w AS employees, last_value(death_date IGNORE NULLS) OVER w AS death_date,
    row_number() OVER (PARTITION BY unit_id, moment ORDER BY id DESC) AS back
  FROM e WINDOW w AS (PARTITION BY unit_id ORDER BY moment NULLS FIRST, id ROWS UNBOUNDED PRECEDING))
SELECT unit_id, CAST(row_number() OVER v AS INT) AS version, moment AS valid_from, lead(moment) OVER v AS valid_to,
  unit_name, region_code, activity_code, size_class, employees, death_date
FROM s WHERE back = 1 WINDOW v AS (PARTITION BY unit_id ORDER BY moment NULLS FIRST)
