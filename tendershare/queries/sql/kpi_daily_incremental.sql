SELECT dia, count(*) FILTER (NOT is_after) AS qtd_before, sum(if(is_after, 0, amount))::DOUBLE AS valor_before,
       count(*) FILTER (is_after) AS qtd_contratos, sum(if(is_after, amount, 0))::DOUBLE AS valor_total
FROM (SELECT *, false AS is_after FROM latest UNION ALL SELECT *, true FROM merged)
WHERE fornecedor_cnpj IN (SELECT cnpj FROM suppliers) GROUP BY dia
