SELECT numero_controle,
       CASE WHEN o.atualizado_em IS NULL THEN 'added'
            WHEN n.atualizado_em IS NULL AND o.dia BETWEEN DATE '2026-04-01' AND DATE '2026-06-01' THEN 'withdrawn'
            WHEN n.atualizado_em > o.atualizado_em THEN 'corrected'
            WHEN n.atualizado_em < o.atualizado_em THEN 'stale' END AS change_type,
       o.valor_global AS valor_old, n.valor_global AS valor_new,
       CASE WHEN change_type IN ('corrected', 'stale') THEN o.nifornecedor IS DISTINCT FROM n.nifornecedor
       END AS supplier_changed
FROM latest o FULL JOIN latest_refetched n USING (numero_controle) WHERE change_type IS NOT NULL
