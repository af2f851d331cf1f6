SELECT cnpj_root, cnpj_order, cnpj_check,
       lpad(cnpj_root, 8, '0') || lpad(cnpj_order, 4, '0') || lpad(cnpj_check, 2, '0') AS cnpj
FROM establishments
