SELECT fornecedor_cnpj, year(dia)::INT AS ano, min(dia) FILTER (so_far > 81000) AS crossed_on, count(*) AS qtd_contratos,
       sum(amount)::DOUBLE AS valor_total
FROM (SELECT *, sum(amount) OVER (PARTITION BY fornecedor_cnpj, year(dia) ORDER BY dia) AS so_far
      FROM mei_facts WHERE dia IS NOT NULL AND amount > 0)
GROUP BY 1, 2 HAVING sum(amount) > 81000
