SELECT CASE
           WHEN upper(tipopessoa) = 'PF' THEN 'natural_person'
           WHEN upper(tipopessoa) IS DISTINCT FROM 'PJ' THEN 'other_type'
           WHEN fornecedor_cnpj IS NULL THEN 'invalid_id'
           WHEN fornecedor_cnpj IN (SELECT cnpj FROM suppliers) THEN 'matched'
           WHEN (fornecedor_cnpj IN (
               SELECT lpad(cnpj_root, 8, '0') || lpad(cnpj_order, 4, '0') || lpad(cnpj_check, 2, '0') FROM establishments
           )) IS NOT TRUE THEN 'unknown_establishment'
           WHEN (left(fornecedor_cnpj, 8) IN (SELECT lpad(cnpj_root, 8, '0') FROM companies)) IS NOT TRUE THEN 'no_company'
           WHEN (left(fornecedor_cnpj, 8) IN (
               SELECT lpad(cnpj_root, 8, '0') FROM tax_options WHERE upper(trim(mei_option, ' ')) = 'S'
           )) IS NOT TRUE THEN 'not_mei'
           ELSE 'inactive'
       END AS reason,
       count(*) AS qtd_contratos, sum(amount)::DOUBLE AS valor_total
FROM records GROUP BY 1
