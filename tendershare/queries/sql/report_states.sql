SELECT row_number() OVER (ORDER BY r.position DESC)::INT AS position, uf, valor_total,
       valor_total / 1e6 AS valor_milhoes, valor_label
FROM state_ranking r JOIN money_labels ON x = valor_total WHERE r.position <= 10
