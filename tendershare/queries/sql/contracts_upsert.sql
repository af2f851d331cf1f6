SELECT numero_controle,
       CASE WHEN NOT is_refetched THEN 'kept' WHEN numero_controle IN (SELECT numero_controle FROM records) THEN 'updated'
            ELSE 'inserted' END AS action,
       atualizado_em, tipopessoa AS tipo_pessoa, nifornecedor AS ni_fornecedor, valor_global, datavigenciafim AS vigencia_fim
FROM merged
