SELECT cnpj_root, lpad(cnpj_root, 8, '0') AS padded_root FROM companies
