WITH periods AS (
    SELECT lpad(cnpj_root, 8, '0') AS root,
           if(regexp_full_match(mei_start, '[0-9]{8}') AND mei_start >= '0001', try_strptime(mei_start, '%Y%m%d'), NULL) AS since,
           if(regexp_full_match(mei_end, '[0-9]{8}') AND mei_end >= '0001', try_strptime(mei_end, '%Y%m%d'), NULL) AS until
    FROM tax_options
)
SELECT mei_at_signing, is_mei AS mei_now, count(*) AS qtd_contratos, count(DISTINCT fornecedor_cnpj) AS n_suppliers,
       sum(amount)::DOUBLE AS valor_total, count(*) / (SELECT count(*) FROM facts) AS share_contratos
FROM (SELECT *, EXISTS (FROM periods WHERE root = left(fornecedor_cnpj, 8) AND since <= dataassinatura
                                       AND (until IS NULL OR until >= dataassinatura)) AS mei_at_signing FROM facts)
GROUP BY mei_at_signing, is_mei
