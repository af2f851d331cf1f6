SELECT cnpj, valid_from, valid_to, valid_to IS NULL AS is_current, uf, municipio, cnae_principal
FROM (
    SELECT *, DATE '2026-04-12' AS valid_from, NULL AS valid_to FROM (FROM prior_suppliers INTERSECT FROM suppliers)
    UNION ALL SELECT *, DATE '2026-04-12', DATE '2026-05-10' FROM (FROM prior_suppliers EXCEPT FROM suppliers)
    UNION ALL SELECT *, DATE '2026-05-10', NULL FROM (FROM suppliers EXCEPT FROM prior_suppliers)
)
