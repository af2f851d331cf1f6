SELECT tier, left(mei_cnae, digits) AS code, count(*) AS qtd_contratos, count(DISTINCT fornecedor_cnpj) AS n_suppliers,
       count(DISTINCT orgao_cnpj) AS n_agencies, sum(amount)::DOUBLE AS valor_total
FROM mei_facts
JOIN (VALUES ('division', 2), ('group', 3), ('class', 5), ('subclass', 7), ('unclassified', NULL)) tiers(tier, digits)
  ON coalesce(regexp_full_match(mei_cnae, '[0-9]{7}'), false) = (digits IS NOT NULL)
GROUP BY 1, 2
