SELECT fornecedor_cnpj, qtd_contratos, format('{:,}', qtd_contratos) AS label FROM supplier_ranking
