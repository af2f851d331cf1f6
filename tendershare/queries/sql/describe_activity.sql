SELECT cnpj, cnae_principal AS mei_cnae, coalesce(descricao, cnae_principal) AS mei_cnae_descricao
FROM registry LEFT JOIN cnaes ON codigo = cnae_principal
