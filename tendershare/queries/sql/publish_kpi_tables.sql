WITH usable AS (SELECT *, coalesce(valor_global, 0) AS amount FROM staged WHERE fornecedor_cnpj IS NOT NULL),
pairs AS (
    SELECT *, CASE WHEN regexp_matches(data_publicacao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND data_publicacao >= '0001'
                   THEN try_cast(left(data_publicacao, 10) AS DATE)::VARCHAR END AS day
    FROM usable JOIN registry ON cnpj = fornecedor_cnpj LEFT JOIN cnaes ON codigo = cnae_principal
),
memberships AS (
    SELECT 'state' AS kpi, uf AS group_code, NULL AS group_name, amount FROM pairs
    UNION ALL SELECT 'activity', cnae_principal, coalesce(descricao, cnae_principal), amount FROM pairs
    UNION ALL SELECT 'agency', orgao_cnpj, orgao_razao, amount FROM pairs
    UNION ALL SELECT 'day', day, NULL, amount FROM pairs
)
SELECT kpi, group_code, group_name, count(*) AS qtd_contratos, sum(amount)::DOUBLE AS valor_total
FROM memberships GROUP BY kpi, group_code, group_name
QUALIFY kpi IN ('state', 'day')
     OR row_number() OVER (PARTITION BY kpi ORDER BY sum(amount) DESC, group_code NULLS LAST, group_name NULLS LAST) <= 50
UNION ALL SELECT 'valid', NULL, NULL, count(*), sum(amount)::DOUBLE FROM usable
UNION ALL SELECT 'mei', NULL, NULL, count(*), sum(amount)::DOUBLE FROM pairs
