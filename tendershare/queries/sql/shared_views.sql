-- Named results that the other statements build on.
WITH
registry_of_all_statuses AS (
    SELECT lpad(e.cnpj_root, 8, '0') || lpad(e.cnpj_order, 4, '0') || lpad(e.cnpj_check, 2, '0') AS cnpj,
           c.legal_name AS razao_social, e.uf, e.municipality_code AS municipio, e.cnae_code AS cnae_principal,
           e.status_code AS situacao_cadastral, 'S' AS flag_mei
    FROM establishments e
    JOIN companies c ON lpad(c.cnpj_root, 8, '0') = lpad(e.cnpj_root, 8, '0')
    JOIN tax_options t ON lpad(t.cnpj_root, 8, '0') = lpad(e.cnpj_root, 8, '0')
    WHERE upper(trim(t.mei_option, ' ')) = 'S'
),
registry AS (SELECT * FROM registry_of_all_statuses WHERE trim(situacao_cadastral, ' ') = '1'),
suppliers AS (
    SELECT cnpj, min(uf) AS uf, min(municipio) AS municipio, min(cnae_principal) AS cnae_principal
    FROM registry WHERE cnpj IS NOT NULL GROUP BY cnpj
),
prior_suppliers AS (
    SELECT lpad(cnpj_root, 8, '0') || lpad(cnpj_order, 4, '0') || lpad(cnpj_check, 2, '0') AS cnpj,
           min(uf) AS uf, min(municipality_code) AS municipio, min(cnae_code) AS cnae_principal
    FROM establishments_prior
    WHERE trim(status_code, ' ') = '1' AND cnpj_order IS NOT NULL AND cnpj_check IS NOT NULL
      AND lpad(cnpj_root, 8, '0') IN (SELECT lpad(cnpj_root, 8, '0') FROM companies)
      AND lpad(cnpj_root, 8, '0') IN (
          SELECT lpad(cnpj_root, 8, '0') FROM tax_options_prior WHERE upper(trim(mei_option, ' ')) = 'S')
    GROUP BY 1
),
both_collections AS (
    SELECT *, numerocontrolepncp AS numero_controle, dataatualizacao AS atualizado_em, valorglobal AS valor_global,
           coalesce(valorglobal, 0) AS amount, orgaoentidade.cnpj AS orgao_cnpj,
           orgaoentidade.razaosocial AS orgao_razao, unidadeorgao.ufsigla AS orgao_uf,
           CASE WHEN upper(tipopessoa) = 'PJ' AND regexp_full_match(nifornecedor, '[^0-9]*([0-9][^0-9]*){14}')
                THEN regexp_replace(nifornecedor, '[^0-9]+', '', 'g') END AS fornecedor_cnpj,
           CASE WHEN regexp_matches(datapublicacaopncp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND datapublicacaopncp >= '0001'
                THEN try_cast(left(datapublicacaopncp, 10) AS DATE) END AS dia
    FROM (SELECT *, false AS is_refetched FROM contracts UNION ALL SELECT *, true FROM contracts_refetch)
),
records AS (SELECT * FROM both_collections WHERE NOT is_refetched),
refetched AS (SELECT * FROM both_collections WHERE is_refetched),
valid AS (SELECT * FROM records WHERE fornecedor_cnpj IS NOT NULL),
matched AS (
    SELECT valid.*, razao_social AS mei_razao_social, uf AS mei_uf, municipio AS mei_municipio,
           cnae_principal AS mei_cnae, coalesce(descricao, cnae_principal) AS mei_cnae_descricao
    FROM valid JOIN registry ON cnpj = fornecedor_cnpj LEFT JOIN cnaes ON codigo = cnae_principal
),
latest AS (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY numero_controle ORDER BY atualizado_em DESC) = 1),
latest_refetched AS (
    SELECT * FROM refetched QUALIFY row_number() OVER (PARTITION BY numero_controle ORDER BY atualizado_em DESC) = 1
),
merged AS (
    SELECT * FROM both_collections
    QUALIFY row_number() OVER (PARTITION BY numero_controle ORDER BY atualizado_em DESC, is_refetched) = 1
),
facts AS (
    SELECT latest.*, cnpj IS NOT NULL AS is_mei, uf AS mei_uf, municipio AS mei_municipio, cnae_principal AS mei_cnae,
           CASE WHEN cnpj IS NOT NULL THEN amount ELSE 0 END AS mei_amount
    FROM latest LEFT JOIN suppliers ON cnpj = fornecedor_cnpj WHERE fornecedor_cnpj IS NOT NULL
),
mei_facts AS (SELECT * FROM facts WHERE is_mei),
participation AS (
    SELECT n AS contratos_mei, n_all AS contratos_total, if(n_all = 0, 0, n / n_all) AS share_contratos,
           v AS valor_mei, v_all AS valor_total, if(v_all = 0, 0, v / v_all) AS share_valor
    FROM (SELECT (SELECT count(*) FROM matched) AS n, (SELECT sum(amount)::DOUBLE FROM matched) AS v,
                 (SELECT count(*) FROM valid) AS n_all, (SELECT sum(amount)::DOUBLE FROM valid) AS v_all)
),
state_ranking AS (
    SELECT row_number() OVER (ORDER BY sum(amount) DESC, mei_uf NULLS LAST)::INT AS position, mei_uf AS uf,
           count(*) AS qtd_contratos, sum(amount)::DOUBLE AS valor_total
    FROM matched GROUP BY mei_uf
),
activity_ranking AS (
    SELECT row_number() OVER (ORDER BY sum(amount) DESC, mei_cnae NULLS LAST)::INT AS position,
           mei_cnae AS cnae_codigo, mei_cnae_descricao AS cnae_descricao,
           count(*) AS qtd_contratos, sum(amount)::DOUBLE AS valor_total
    FROM matched GROUP BY mei_cnae, mei_cnae_descricao
),
agency_ranking AS (
    SELECT row_number() OVER (ORDER BY sum(amount) DESC, orgao_cnpj NULLS LAST, orgao_razao NULLS LAST)::INT AS position,
           orgao_cnpj, orgao_razao, count(*) AS qtd_contratos, sum(amount)::DOUBLE AS valor_total
    FROM matched GROUP BY orgao_cnpj, orgao_razao
),
daily_series AS (SELECT dia, count(*) AS qtd_contratos, sum(amount)::DOUBLE AS valor_total FROM matched GROUP BY dia),
money_labels AS (
    SELECT x, CASE WHEN x >= 1e9 THEN printf('R$ %.2f bi', x / 1e9) WHEN x >= 1e6 THEN printf('R$ %.2f mi', x / 1e6)
                   WHEN x >= 1e3 THEN printf('R$ %.1f mil', x / 1e3) ELSE printf('R$ %.2f', x) END AS valor_label
    FROM (SELECT valor_total AS x FROM state_ranking UNION SELECT valor_total FROM activity_ranking
          UNION SELECT valor_total FROM agency_ranking
          UNION SELECT unnest([coalesce(valor_mei, 0), coalesce(valor_total, 0)]) FROM participation)
),
headline AS (
    SELECT format('{:,}', contratos_mei) AS n_mei, format('{:,}', contratos_total) AS n_all,
           (SELECT valor_label FROM money_labels WHERE x = coalesce(valor_mei, 0)) AS v_mei,
           (SELECT valor_label FROM money_labels WHERE x = coalesce(valor_total, 0)) AS v_all,
           coalesce(share_contratos, 0) AS by_count, coalesce(share_valor, 0) AS by_value
    FROM participation
),
agency_valid_shares AS (
    SELECT orgao_cnpj, if(sum(valor_global) = 0, 0,
                          sum(if(fornecedor_cnpj IS NULL, 0, valor_global))::DOUBLE / sum(valor_global)::DOUBLE) AS share
    FROM records GROUP BY orgao_cnpj
),
supplier_ranking AS (
    SELECT row_number() OVER (ORDER BY sum(amount) DESC, fornecedor_cnpj)::INT AS position, fornecedor_cnpj,
           count(*) AS qtd_contratos, sum(amount)::DOUBLE AS valor_total
    FROM valid GROUP BY fornecedor_cnpj
),
responses AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
                   CASE WHEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data'), 'NULL') IN ('ARRAY', 'NULL')
                        THEN json_extract(body, '$.data[*]') END
              END AS documents
    FROM contract_pages
),
json_lines AS (
    SELECT file_name, CASE WHEN json_valid(json_text) THEN
                           CASE WHEN json_type(json_text) = 'OBJECT' THEN json_text::JSON END END AS document
    FROM contract_lines WHERE regexp_matches(json_text, '\S')
),
json_contracts AS (
    SELECT *, document ->> 'numeroControlePNCP' AS numero_controle, document ->> 'tipoPessoa' AS tipo_pessoa,
           document ->> 'niFornecedor' AS ni_fornecedor, document ->> 'dataPublicacaoPncp' AS data_publicacao,
           try_cast(document ->> 'valorGlobal' AS DECIMAL(20, 4)) AS valor_global,
           document ->> '$.orgaoEntidade.cnpj' AS orgao_cnpj, document ->> '$.orgaoEntidade.razaoSocial' AS orgao_razao,
           CASE WHEN upper(tipo_pessoa) = 'PJ' AND regexp_full_match(ni_fornecedor, '[^0-9]*([0-9][^0-9]*){14}')
                THEN regexp_replace(ni_fornecedor, '[^0-9]+', '', 'g') END AS fornecedor_cnpj
    FROM (SELECT NULL AS file_name, response_id, generate_subscripts(documents, 1)::INT AS position,
                 unnest(documents) AS document FROM responses
          UNION ALL
          SELECT file_name, NULL, NULL, document FROM json_lines
          WHERE file_name NOT IN (SELECT file_name FROM json_lines WHERE document IS NULL))
    WHERE json_type(document) = 'OBJECT'
),
landed AS (SELECT * EXCLUDE (file_name) FROM json_contracts WHERE file_name IS NULL),
staged AS (SELECT * EXCLUDE (response_id, position) FROM json_contracts WHERE file_name IS NOT NULL),
window_days AS (SELECT DATE '2025-11-07' + range::INT AS dia FROM range(185))
