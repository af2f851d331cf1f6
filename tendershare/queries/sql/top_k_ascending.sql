SELECT * REPLACE (row_number() OVER (ORDER BY r.position DESC)::INT AS position)
FROM supplier_ranking r WHERE r.position <= 15
