WITH keyed AS (
    SELECT 'companies' AS table_name, lpad(cnpj_root, 8, '0') AS root, root AS key, 'establishments' AS parent,
           [legal_name, legal_nature, owner_role, share_capital, size_code, public_owner] AS content FROM companies
    UNION ALL
    SELECT 'establishments', lpad(cnpj_root, 8, '0') AS root, root || lpad(cnpj_order, 4, '0') || lpad(cnpj_check, 2, '0'),
           'companies', [status_code, trade_name, opened_on, cnae_code, secondary_cnaes, uf, municipality_code, phone, email]
    FROM establishments
    UNION ALL
    SELECT 'tax_options', lpad(cnpj_root, 8, '0'), lpad(cnpj_root, 8, '0'), 'companies',
           [simples_option, simples_start, simples_end, mei_option, mei_start, mei_end] FROM tax_options
),
per_key AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT content) AS variants
    FROM keyed WHERE key IS NOT NULL GROUP BY table_name, key
),
orphans AS (SELECT k.table_name FROM keyed k ANTI JOIN keyed p ON p.table_name = k.parent AND p.root = k.root
            WHERE k.root IS NOT NULL)
SELECT name AS table_name,
       (SELECT count(*) FROM keyed WHERE table_name = name) AS n_rows,
       (SELECT count(*) FROM keyed WHERE table_name = name AND key IS NULL) AS null_key_rows,
       (SELECT count(*) FROM per_key WHERE table_name = name) AS distinct_keys,
       (SELECT count(*) FROM per_key WHERE table_name = name AND copies > 1) AS repeated_keys,
       (SELECT count(*) FROM per_key WHERE table_name = name AND variants > 1) AS conflicting_keys,
       (SELECT count(*) FROM orphans WHERE table_name = name) AS orphan_rows
FROM (VALUES ('companies'), ('establishments'), ('tax_options')) names(name)
