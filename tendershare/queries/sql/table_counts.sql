SELECT 'contracts' AS table_name, count(*) AS n_rows, coalesce(sum(valorglobal), 0)::DOUBLE AS valor_total FROM contracts
UNION ALL SELECT 'companies', count(*), NULL FROM companies
UNION ALL SELECT 'establishments', count(*), NULL FROM establishments
UNION ALL SELECT 'tax_options', count(*), NULL FROM tax_options
UNION ALL SELECT 'cnaes', count(*), NULL FROM cnaes
