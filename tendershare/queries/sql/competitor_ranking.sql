SELECT mei_cnae, mei_uf, row_number() OVER (market ORDER BY sum(amount) DESC, fornecedor_cnpj)::INT AS position,
       fornecedor_cnpj, count(*) AS qtd_contratos, sum(amount)::DOUBLE AS valor_total,
       count(*) OVER market AS market_suppliers,
       coalesce(sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER market, 0)::DOUBLE, 0) AS market_share
FROM mei_facts WHERE mei_cnae IS NOT NULL AND mei_uf IS NOT NULL
GROUP BY mei_cnae, mei_uf, fornecedor_cnpj
WINDOW market AS (PARTITION BY mei_cnae, mei_uf)
QUALIFY position <= 10
