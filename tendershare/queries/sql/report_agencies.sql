SELECT row_number() OVER (ORDER BY r.position DESC)::INT AS position, orgao_cnpj,
       left(regexp_replace(orgao_razao, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 60) AS label,
       valor_total, valor_total / 1e6 AS valor_milhoes, valor_label
FROM agency_ranking r JOIN money_labels ON x = valor_total WHERE r.position <= 15
