SELECT count(*) AS contratos_raw, sum(amount)::DOUBLE AS valor_raw, count(fornecedor_cnpj) AS contratos_total,
       (sum(amount) FILTER (fornecedor_cnpj IS NOT NULL))::DOUBLE AS valor_total
FROM records
