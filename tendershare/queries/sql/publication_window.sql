SELECT numero_controle, atualizado_em, dia, nifornecedor AS ni_fornecedor, valor_global
FROM records WHERE dia BETWEEN DATE '2025-11-07' AND DATE '2026-05-10'
