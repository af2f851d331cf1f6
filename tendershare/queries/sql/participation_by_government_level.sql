SELECT ['level_branch', 'level', 'branch', 'all'][grouping(esfera, poder) + 1] AS breakdown, esfera, poder,
       count(*) FILTER (is_mei) AS contratos_mei, count(*) AS contratos_total,
       if(count(*) = 0, 0, count(*) FILTER (is_mei) / count(*)) AS share_contratos,
       sum(mei_amount)::DOUBLE AS valor_mei, sum(amount)::DOUBLE AS valor_total,
       if(sum(amount) = 0, 0, sum(mei_amount)::DOUBLE / sum(amount)::DOUBLE) AS share_valor
FROM (SELECT *, orgaoentidade.esferaid AS esfera, orgaoentidade.poderid AS poder FROM facts)
GROUP BY CUBE (esfera, poder) HAVING count(*) > 0
