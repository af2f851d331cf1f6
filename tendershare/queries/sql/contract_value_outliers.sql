WITH priced AS (SELECT * FROM mei_facts WHERE amount > 0),
activities AS (
    SELECT mei_cnae, count(*) AS activity_contracts,
           list(valor_global ORDER BY valor_global)[(count(*) + 1) // 2] AS activity_median
    FROM priced GROUP BY mei_cnae
)
SELECT numero_controle, fornecedor_cnpj, mei_cnae, valor_global, activity_contracts, activity_median,
       valor_global::DOUBLE / activity_median::DOUBLE AS ratio
FROM priced JOIN activities USING (mei_cnae) WHERE activity_contracts >= 10 AND valor_global > 20 * activity_median
