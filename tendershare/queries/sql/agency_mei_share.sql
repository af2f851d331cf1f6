SELECT orgao_cnpj,
       (SELECT orgao_razao FROM facts n WHERE n.orgao_cnpj = f.orgao_cnpj AND orgao_razao IS NOT NULL
        GROUP BY orgao_razao ORDER BY count(*) DESC, orgao_razao LIMIT 1) AS orgao_razao,
       count(*) FILTER (is_mei) AS contratos_mei, count(*) AS contratos_total,
       count(DISTINCT fornecedor_cnpj) FILTER (is_mei) AS n_mei_suppliers,
       sum(mei_amount)::DOUBLE AS valor_mei, sum(amount)::DOUBLE AS valor_total,
       contratos_mei / contratos_total AS share_contratos, if(valor_total = 0, 0, valor_mei / valor_total) AS share_valor
FROM facts f WHERE orgao_cnpj IS NOT NULL GROUP BY orgao_cnpj
