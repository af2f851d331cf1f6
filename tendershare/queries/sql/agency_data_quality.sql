SELECT orgao_cnpj, count(*) AS n_rows, count(DISTINCT numero_controle) AS n_contracts,
       count(DISTINCT orgao_razao) AS n_names, count(*) FILTER (bad_supplier) AS n_bad_supplier,
       count(*) FILTER (bad_value) AS n_bad_value, count(*) FILTER (dia IS NULL) AS n_bad_day,
       count(*) FILTER (NOT bad_supplier AND NOT bad_value AND dia IS NOT NULL) AS n_clean, n_clean / n_rows AS clean_share
FROM (SELECT *, tipopessoa IS NULL OR (upper(tipopessoa) = 'PJ' AND fornecedor_cnpj IS NULL) AS bad_supplier,
             amount <= 0 AS bad_value FROM records)
GROUP BY orgao_cnpj
