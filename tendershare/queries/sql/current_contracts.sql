SELECT numero_controle, fornecedor_cnpj, dia, valor_global, orgao_cnpj, orgao_uf, is_mei, mei_uf, mei_municipio, mei_cnae
FROM facts
