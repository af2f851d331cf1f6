SELECT orgao_uf, mei_uf, orgao_uf = mei_uf AS is_local, count(*) AS qtd_contratos,
       count(DISTINCT fornecedor_cnpj) AS n_suppliers, sum(amount)::DOUBLE AS valor_total,
       coalesce(sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY orgao_uf), 0)::DOUBLE, 0) AS share_of_buyer
FROM mei_facts GROUP BY orgao_uf, mei_uf
