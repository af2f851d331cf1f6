WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY fornecedor_cnpj) AS buyers
    FROM (SELECT DISTINCT mei_cnae, mei_uf, orgao_cnpj, fornecedor_cnpj FROM mei_facts WHERE orgao_cnpj IS NOT NULL)
),
pairs AS (
    SELECT a.fornecedor_cnpj, b.fornecedor_cnpj AS rival_cnpj, count(*) AS shared_agencies,
           count(*) / (a.buyers + b.buyers - count(*)) AS overlap
    FROM sales a JOIN sales b USING (mei_cnae, mei_uf, orgao_cnpj)
    WHERE a.fornecedor_cnpj <> b.fornecedor_cnpj GROUP BY a.fornecedor_cnpj, b.fornecedor_cnpj, a.buyers, b.buyers
)
SELECT fornecedor_cnpj,
       row_number() OVER (PARTITION BY fornecedor_cnpj ORDER BY shared_agencies DESC, overlap DESC, rival_cnpj)::INT AS position,
       rival_cnpj, shared_agencies, overlap
FROM pairs QUALIFY position <= 5
