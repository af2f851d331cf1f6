WITH ids AS (
    SELECT fornecedor_cnpj, left(fornecedor_cnpj, 12) AS stem, count(*) AS qtd_contratos, sum(amount)::DOUBLE AS valor_total
    FROM valid GROUP BY fornecedor_cnpj
),
first_digit AS (
    SELECT *, list_sum(list_transform([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], lambda w, i: w * stem[i]::INT)) % 11 AS r1,
           stem || if(r1 < 2, 0, 11 - r1) AS thirteen
    FROM ids
),
second_digit AS (
    SELECT *, list_sum(list_transform([6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], lambda w, i: w * thirteen[i]::INT)) % 11 AS r2,
           thirteen || if(r2 < 2, 0, 11 - r2) AS corrected_cnpj
    FROM first_digit
)
SELECT fornecedor_cnpj, corrected_cnpj, qtd_contratos, valor_total,
       corrected_cnpj IN (SELECT cnpj FROM suppliers) AS corrected_is_mei
FROM second_digit WHERE corrected_cnpj <> fornecedor_cnpj
