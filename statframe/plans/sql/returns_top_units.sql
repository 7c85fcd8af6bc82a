-- needs: returns_rank_units
SELECT * FROM returns_rank_units WHERE rank <= 5
