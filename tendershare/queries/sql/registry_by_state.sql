SELECT row_number() OVER (ORDER BY count(*) DESC, uf NULLS LAST)::INT AS position, uf, count(*) AS total
FROM registry GROUP BY uf QUALIFY position <= 10
