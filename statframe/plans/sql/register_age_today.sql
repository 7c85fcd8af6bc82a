SELECT unit_id,
       CAST(year(current_date) - year(birth_date)
            - CASE WHEN month(current_date) > month(birth_date)
                     OR (month(current_date) = month(birth_date) AND day(current_date) >= day(birth_date))
                   THEN 0 ELSE 1 END AS INTEGER) AS age_years
FROM business_register
WHERE (death_date IS NULL OR death_date > current_date) AND birth_date <= current_date
