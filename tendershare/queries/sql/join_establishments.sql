SELECT lpad(e.cnpj_root, 8, '0') AS cnpj_root, legal_name, mei_option, cnpj_order, cnpj_check, status_code, uf
FROM establishments e
JOIN companies c ON lpad(c.cnpj_root, 8, '0') = lpad(e.cnpj_root, 8, '0')
JOIN tax_options t ON lpad(t.cnpj_root, 8, '0') = lpad(e.cnpj_root, 8, '0')
