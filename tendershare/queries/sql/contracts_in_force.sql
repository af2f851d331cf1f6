SELECT d.dia, count(numero_controle) AS qtd_contratos, count(DISTINCT fornecedor_cnpj) AS n_suppliers,
       coalesce(sum(amount), 0)::DOUBLE AS valor_total
FROM window_days d LEFT JOIN mei_facts ON d.dia BETWEEN datavigenciainicio AND coalesce(datavigenciafim, DATE '9999-12-31')
GROUP BY d.dia
