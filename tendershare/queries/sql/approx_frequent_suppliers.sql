SELECT fornecedor_cnpj, count(*) AS approx_contratos, (sum(count(*)) OVER ())::BIGINT AS contratos_total
FROM valid GROUP BY fornecedor_cnpj QUALIFY 500 * approx_contratos >= contratos_total
