WITH with_added AS (FROM latest UNION ALL FROM latest_refetched ANTI JOIN latest USING (numero_controle)),
remaining AS (
    FROM merged WHERE numero_controle IN (SELECT numero_controle FROM refetched)
        OR (dia BETWEEN DATE '2026-04-01' AND DATE '2026-06-01') IS NOT TRUE
),
states AS (
    SELECT 1 AS position, * FROM latest UNION ALL SELECT 2, * FROM latest UNION ALL SELECT 3, * FROM with_added
    UNION ALL SELECT 4, * FROM merged UNION ALL SELECT 5, * FROM remaining UNION ALL SELECT 6, * FROM remaining
),
counted AS (
    SELECT position, amount, if(position = 1, DATE '2026-05-01', DATE '2026-06-01') AS run_date,
           if(position = 6, fornecedor_cnpj IN (SELECT cnpj FROM suppliers),
              fornecedor_cnpj IN (SELECT cnpj FROM prior_suppliers)) AS is_mei
    FROM states WHERE fornecedor_cnpj IS NOT NULL AND dia BETWEEN run_date - 184 AND run_date
),
totals AS (
    SELECT position, count(*) FILTER (is_mei) AS n, count(amount) AS n_all,
           coalesce(sum(amount) FILTER (is_mei), 0) AS v, coalesce(sum(amount), 0) AS v_all
    FROM (SELECT range::INT AS position FROM range(1, 7)) LEFT JOIN counted USING (position) GROUP BY position
)
SELECT position, ['previous', 'window', 'added', 'corrected', 'withdrawn', 'registry'][position] AS step,
       n AS contratos_mei, n_all AS contratos_total, v::DOUBLE AS valor_mei, v_all::DOUBLE AS valor_total,
       if(v_all = 0, 0, valor_mei / valor_total) AS share_valor, n - lag(n) OVER steps AS delta_contratos_mei,
       (v - lag(v) OVER steps)::DOUBLE AS delta_valor_mei
FROM totals WINDOW steps AS (ORDER BY position)
