SELECT DISTINCT numero_controle, document ->> 'dataAtualizacao' AS data_atualizacao, data_publicacao, valor_global,
       fornecedor_cnpj
FROM landed
