SELECT lpad(c.cnpj_root, 8, '0') AS cnpj_root, legal_name, mei_option
FROM companies c JOIN tax_options t ON lpad(t.cnpj_root, 8, '0') = lpad(c.cnpj_root, 8, '0')
