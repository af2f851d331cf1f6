SELECT DISTINCT orgao_cnpj, orgao_razao,
       left(regexp_replace(orgao_razao, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 60) AS label
FROM records
