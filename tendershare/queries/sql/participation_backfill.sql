SELECT run_date, n AS contratos_mei, n_all AS contratos_total, if(n_all = 0, 0, n / n_all) AS share_contratos,
       v AS valor_mei, v_all AS valor_total, if(v_all = 0, 0, v / v_all) AS share_valor
FROM (SELECT (DATE '2025-11-01' + to_months(range::INT))::DATE AS run_date FROM range(7)),
     LATERAL (SELECT count(*) AS n, sum(amount)::DOUBLE AS v FROM matched WHERE dia BETWEEN run_date - 184 AND run_date),
     LATERAL (SELECT count(*) AS n_all, sum(amount)::DOUBLE AS v_all FROM valid WHERE dia BETWEEN run_date - 184 AND run_date)
