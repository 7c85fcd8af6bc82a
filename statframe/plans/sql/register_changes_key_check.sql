SELECT change_id, count(*) AS n_rows FROM register_changes
GROUP BY change_id HAVING change_id IS NULL OR count(*) > 1
