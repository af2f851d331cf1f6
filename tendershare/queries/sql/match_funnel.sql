SELECT (SELECT count(*) FROM contracts) AS contratos_raw, contratos_total AS contratos_validos, contratos_mei,
       100 * share_contratos AS pct_contratos, 100 * share_valor AS pct_valor, valor_mei / 1e6 AS valor_mei_milhoes
FROM participation
