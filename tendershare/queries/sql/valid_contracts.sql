SELECT numero_controle, atualizado_em, fornecedor_cnpj, dia, valor_global, orgao_cnpj, orgao_razao FROM valid
