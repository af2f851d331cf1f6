SELECT orgao_cnpj, share,
       CASE WHEN p < 0.01 THEN printf('%.4f%%', p) WHEN p < 0.1 THEN printf('%.3f%%', p) ELSE printf('%.2f%%', p) END
           AS label
FROM (SELECT *, 100 * coalesce(share, 0) AS p FROM agency_valid_shares)
