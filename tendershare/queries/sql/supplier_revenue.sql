SELECT fornecedor_cnpj, mei_razao_social, count(*) AS qtd_contratos, sum(amount)::DOUBLE AS valor_total,
       sum(amount)::DOUBLE / count(*) AS valor_medio
FROM matched GROUP BY fornecedor_cnpj, mei_razao_social
