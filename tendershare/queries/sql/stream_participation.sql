SELECT date_trunc('week', dia)::DATE AS week_start, count(*) FILTER (is_mei) AS contratos_mei, count(*) AS contratos_total,
       if(count(*) = 0, 0, count(*) FILTER (is_mei) / count(*)) AS share_contratos,
       sum(mei_amount)::DOUBLE AS valor_mei, sum(amount)::DOUBLE AS valor_total,
       if(sum(amount) = 0, 0, sum(mei_amount)::DOUBLE / sum(amount)::DOUBLE) AS share_valor
FROM facts GROUP BY 1
