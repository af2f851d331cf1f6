SELECT row_number() OVER (ORDER BY r.position DESC)::INT AS position, cnae_codigo,
       if(regexp_matches(cnae_descricao, '[^\s\v\x85\pZ]'), left(cnae_descricao, 50), cnae_codigo) AS label,
       valor_total, valor_total / 1e6 AS valor_milhoes, valor_label
FROM activity_ranking r JOIN money_labels ON x = valor_total WHERE r.position <= 15
