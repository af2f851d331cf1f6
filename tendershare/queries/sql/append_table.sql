SELECT * FROM tax_options_prior UNION ALL SELECT cnpj_root, simples_option, mei_option FROM tax_options
