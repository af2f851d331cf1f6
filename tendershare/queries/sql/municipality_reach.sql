SELECT uf, municipio, count(DISTINCT cnpj) AS n_registered, count(DISTINCT fornecedor_cnpj) AS n_contracted,
       n_contracted / n_registered AS reach, count(numero_controle) AS qtd_contratos,
       coalesce(sum(amount), 0)::DOUBLE AS valor_total
FROM suppliers LEFT JOIN facts ON fornecedor_cnpj = cnpj GROUP BY uf, municipio
