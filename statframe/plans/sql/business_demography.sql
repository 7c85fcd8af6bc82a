WITH e AS (
  SELECT enterprise_id, min(birth_date) AS born, CASE WHEN count(*) = count(death_date) THEN max(death_date) END AS died
  FROM business_register GROUP BY enterprise_id),
main AS (
  SELECT enterprise_id, upper(substr(activity_code, 1, 1)) AS section FROM business_register
  QUALIFY row_number() OVER (PARTITION BY enterprise_id ORDER BY employees DESC NULLS LAST, unit_id) = 1),
y AS (SELECT CAST(unnest(range((SELECT min(year(born)) FROM e), 2025)) AS INTEGER) AS year)
SELECT section, y.year, count(*) AS n_active, count(*) FILTER (year(born) = y.year) AS n_born, count(*) FILTER (year(died) = y.year) AS n_died,
  count(*) FILTER (year(born) = y.year - 1) AS survived_1, count(*) FILTER (year(born) = y.year - 5) AS survived_5
FROM e JOIN main USING (enterprise_id) JOIN y ON year(born) <= y.year AND (died IS NULL OR year(died) >= y.year)
WHERE died IS NULL OR died >= born GROUP BY section, y.year
