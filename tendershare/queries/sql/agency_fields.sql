SELECT numerocontrolepncp, orgao_cnpj, orgao_razao, orgaoentidade.esferaid AS esfera, orgaoentidade.poderid AS poder,
       orgao_uf, unidadeorgao.codigounidade AS unidade
FROM records
