WITH amounts AS (
    SELECT mei_cnae, sum(amount) AS own, sum(sum(amount)) OVER (PARTITION BY mei_cnae) AS total,
           row_number() OVER largest_first AS place, sum(sum(amount)) OVER largest_first AS so_far
    FROM mei_facts WHERE amount > 0 GROUP BY mei_cnae, fornecedor_cnpj
    WINDOW largest_first AS (PARTITION BY mei_cnae ORDER BY sum(amount) DESC, fornecedor_cnpj)
)
SELECT mei_cnae, count(*) AS n_suppliers, total::DOUBLE AS valor_total, sum((own::DOUBLE / total::DOUBLE) ** 2) AS hhi,
       (sum(own) FILTER (place <= 4))::DOUBLE / total::DOUBLE AS top4_share,
       min(place) FILTER (so_far >= total - so_far) AS suppliers_for_half
FROM amounts GROUP BY mei_cnae, total
