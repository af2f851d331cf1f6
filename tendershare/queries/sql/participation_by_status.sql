SELECT *, coalesce(contratos_mei / (SELECT nullif(count(*), 0) FROM valid), 0) AS share_contratos,
       coalesce(valor_mei / (SELECT nullif(sum(amount), 0)::DOUBLE FROM valid), 0) AS share_valor
FROM (
    SELECT trim(situacao_cadastral, ' ') AS status_code, count(DISTINCT row_id) AS registry_rows,
           count(fornecedor_cnpj) AS contratos_mei, coalesce(sum(amount), 0)::DOUBLE AS valor_mei
    FROM (SELECT *, row_number() OVER () AS row_id FROM registry_of_all_statuses)
    LEFT JOIN valid ON fornecedor_cnpj = cnpj GROUP BY 1
)
