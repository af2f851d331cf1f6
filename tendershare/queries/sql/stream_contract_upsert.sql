SELECT numero_controle, atualizado_em, first_version_at, n_versions, fornecedor_cnpj, valor_global
FROM latest JOIN (
    SELECT numero_controle, min(atualizado_em) AS first_version_at, count(DISTINCT atualizado_em) AS n_versions
    FROM records GROUP BY numero_controle
) USING (numero_controle)
