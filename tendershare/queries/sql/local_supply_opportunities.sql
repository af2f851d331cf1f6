WITH places AS (
    SELECT lpad(cnpj_root, 8, '0') || lpad(cnpj_order, 4, '0') || lpad(cnpj_check, 2, '0') AS cnpj,
           min(cnae_code) AS activity, list(cnae_code) AS main, flatten(list(string_split(secondary_cnaes, ','))) AS other
    FROM establishments GROUP BY 1
),
demand AS (
    SELECT orgao_uf AS uf, activity AS cnae_codigo, count(*) AS qtd_contratos, sum(amount)::DOUBLE AS valor_total
    FROM facts JOIN places ON cnpj = fornecedor_cnpj
    WHERE NOT is_mei AND orgao_uf IS NOT NULL AND activity IS NOT NULL AND amount > 0 AND amount <= 81000 GROUP BY ALL
),
supply AS (
    SELECT uf, unnest(list_distinct(list_concat(main, other))) AS cnae_codigo, main,
           cnpj NOT IN (SELECT fornecedor_cnpj FROM facts) AS is_idle
    FROM suppliers JOIN places USING (cnpj)
)
SELECT uf, cnae_codigo, qtd_contratos, valor_total, count(*) FILTER (list_contains(main, cnae_codigo)) AS n_mei_main,
       count(*) FILTER (NOT list_contains(main, cnae_codigo)) AS n_mei_secondary, count(*) FILTER (is_idle) AS n_mei_idle
FROM demand LEFT JOIN supply USING (uf, cnae_codigo) GROUP BY 1, 2, 3, 4
