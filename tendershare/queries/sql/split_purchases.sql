WITH small AS (SELECT * FROM mei_facts WHERE amount > 0 AND amount <= 50000)
SELECT orgao_cnpj, fornecedor_cnpj, min(dataassinatura) AS first_signed, last_signed, count(*) AS qtd_contratos,
       sum(amount)::DOUBLE AS valor_total
FROM (SELECT DISTINCT orgao_cnpj, fornecedor_cnpj, dataassinatura AS last_signed FROM small)
JOIN small USING (orgao_cnpj, fornecedor_cnpj)
WHERE dataassinatura BETWEEN last_signed - 29 AND last_signed
GROUP BY orgao_cnpj, fornecedor_cnpj, last_signed HAVING sum(amount) > 50000
QUALIFY row_number() OVER (PARTITION BY orgao_cnpj, fornecedor_cnpj ORDER BY sum(amount) DESC, last_signed DESC) = 1
