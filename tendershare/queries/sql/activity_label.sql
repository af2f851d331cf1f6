SELECT cnpj, cnae_principal AS mei_cnae,
       if(regexp_matches(text, '[^\s\v\x85\pZ]'), left(text, 50), cnae_principal) AS label
FROM (SELECT *, coalesce(descricao, cnae_principal) AS text FROM registry LEFT JOIN cnaes ON codigo = cnae_principal)
