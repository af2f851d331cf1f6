SELECT numero_controle, fornecedor_cnpj, dia, valor_global, orgao_cnpj, orgao_razao,
       mei_razao_social, mei_uf, mei_municipio, mei_cnae, mei_cnae_descricao
FROM matched
