WITH ids AS (
    SELECT o.uf AS old_uf, n.uf AS new_uf, coalesce(amount, 0) AS amount,
           CASE WHEN o.cnpj IS NULL THEN 'entered' WHEN n.cnpj IS NULL THEN 'left'
                WHEN o.uf IS DISTINCT FROM n.uf THEN 'moved' ELSE 'stayed' END AS event
    FROM prior_suppliers o FULL JOIN suppliers n ON o.cnpj = n.cnpj
    LEFT JOIN (SELECT fornecedor_cnpj, sum(amount) AS amount FROM facts GROUP BY 1) ON fornecedor_cnpj = coalesce(o.cnpj, n.cnpj)
)
SELECT uf, count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after,
       count(*) FILTER (event = 'entered') AS n_entered, count(*) FILTER (event = 'left') AS n_left,
       count(*) FILTER (event = 'moved' AND is_after) AS n_moved_in,
       count(*) FILTER (event = 'moved' AND NOT is_after) AS n_moved_out,
       sum(if(event = 'entered', amount, 0))::DOUBLE AS valor_entered, sum(if(event = 'left', amount, 0))::DOUBLE AS valor_left
FROM (SELECT *, old_uf AS uf, false AS is_after FROM ids WHERE event <> 'entered'
      UNION ALL SELECT *, new_uf, true FROM ids WHERE event <> 'left')
GROUP BY uf
