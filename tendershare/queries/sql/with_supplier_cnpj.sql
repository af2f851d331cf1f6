SELECT numero_controle, tipopessoa AS tipo_pessoa, nifornecedor AS ni_fornecedor, fornecedor_cnpj FROM records
