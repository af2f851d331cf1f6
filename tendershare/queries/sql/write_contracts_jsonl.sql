SELECT numero_controle, atualizado_em, datapublicacaopncp AS data_publicacao, dataassinatura AS data_assinatura,
       datavigenciainicio AS vigencia_inicio, datavigenciafim AS vigencia_fim, tipopessoa AS tipo_pessoa,
       nifornecedor AS ni_fornecedor, nomerazaosocialfornecedor AS nome_fornecedor, valor_global,
       objetocontrato AS objeto, orgao_cnpj, orgao_razao, orgaoentidade.esferaid AS esfera,
       orgaoentidade.poderid AS poder, orgao_uf, unidadeorgao.codigounidade AS unidade,
       categoriaprocesso.nome AS categoria, dia, fornecedor_cnpj
FROM records
