SELECT tipopessoa, nifornecedor, fornecedor_cnpj, count(*) AS n_rows FROM records GROUP BY ALL
