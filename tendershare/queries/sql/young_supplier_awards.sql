WITH openings AS (
    SELECT lpad(cnpj_root, 8, '0') || lpad(cnpj_order, 4, '0') || lpad(cnpj_check, 2, '0') AS fornecedor_cnpj,
           min(try_strptime(opened_on, '%Y%m%d'))::DATE AS opened_on
    FROM establishments WHERE regexp_full_match(opened_on, '[0-9]{8}') AND opened_on >= '0001' GROUP BY 1
)
SELECT numero_controle, fornecedor_cnpj, orgao_cnpj, valor_global, opened_on, dataassinatura AS data_assinatura,
       (dataassinatura - opened_on)::INT AS age_days
FROM mei_facts JOIN openings USING (fornecedor_cnpj) WHERE age_days < 90
